-- The receipt fact with the UTC month of each scan.
-- uses: fct_receipts
SELECT *, date_trunc('month', timezone('UTC', date_scanned))::DATE AS scan_month
FROM fct_receipts
