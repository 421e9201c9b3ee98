SELECT receipt_id, date_trunc('month', timezone('UTC', date_scanned))::DATE AS scan_month
FROM stg_receipts
