-- uses: invalid_receipts
SELECT 'Receipts with Item Count Mismatch' AS test, count(*) AS count
FROM invalid_receipts
WHERE rule = 'item_count_mismatch'
