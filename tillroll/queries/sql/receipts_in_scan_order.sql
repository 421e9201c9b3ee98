-- uses: fct_receipts
SELECT receipt_id, date_scanned FROM fct_receipts ORDER BY date_scanned NULLS FIRST, receipt_id
