-- The newest usable message of each receipt.
-- uses: feed_receipts
SELECT DISTINCT ON (receipt_id) *
FROM feed_receipts
ORDER BY receipt_id, modify_date DESC NULLS LAST, message_id DESC
