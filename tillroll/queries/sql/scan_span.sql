-- uses: fct_receipts
SELECT count(*) AS receipt_count, min(date_scanned) AS first_scan, max(date_scanned) AS last_scan
FROM fct_receipts
