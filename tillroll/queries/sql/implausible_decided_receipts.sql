-- uses: fct_receipts, invalid_receipts
SELECT DISTINCT receipt_id, rewards_receipt_status
FROM fct_receipts
JOIN invalid_receipts USING (receipt_id)
WHERE rewards_receipt_status IN ('ACCEPTED', 'REJECTED')
    AND regexp_matches(rule, '_after_|negative_')
