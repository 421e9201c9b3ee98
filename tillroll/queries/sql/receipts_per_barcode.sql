SELECT barcode, count(DISTINCT receipt_id) AS receipt_count FROM stg_items GROUP BY barcode
