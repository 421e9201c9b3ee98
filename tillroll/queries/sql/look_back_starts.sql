SELECT
    receipt_id,
    timezone('UTC', timezone('UTC', date_scanned) - INTERVAL 6 MONTHS) AS look_back_start
FROM stg_receipts
