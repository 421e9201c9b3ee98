-- uses: parsed_receipts, feed_items
SELECT
    m.message_id,
    published_at,
    if(receipt_id IS NULL, 'rejected', 'loaded') AS outcome,
    receipt_id,
    rewards_receipt_status,
    total_spent,
    if(
        receipt_id IS NULL, NULL,
        (SELECT count(*) FROM feed_items i WHERE i.message_id = m.message_id)
    )::INTEGER
        AS item_count
FROM (SELECT DISTINCT message_id, published_at FROM receipt_feed) m
LEFT JOIN parsed_receipts ON source = 'receipt_feed' AND line_id = m.message_id
