-- uses: invalid_receipts
SELECT 'Invalid Date Records' AS test, count(DISTINCT receipt_id) AS count
FROM invalid_receipts
WHERE contains(rule, '_after_')
