-- uses: fct_receipts
SELECT DISTINCT ON (user_id) user_id, receipt_id, date_scanned
FROM fct_receipts
WHERE user_id IS NOT NULL AND date_scanned IS NOT NULL
ORDER BY user_id, date_scanned, receipt_id
