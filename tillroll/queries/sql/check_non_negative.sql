-- uses: invalid_receipts
SELECT 'Invalid Numeric Values' AS test, count(DISTINCT receipt_id) AS count
FROM invalid_receipts
WHERE starts_with(rule, 'negative_')
