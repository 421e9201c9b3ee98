SELECT receipt_id, barcode, brand_id, name FROM stg_items LEFT JOIN stg_brands USING (barcode)
