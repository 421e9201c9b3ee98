SELECT * FROM stg_items ANTI JOIN stg_receipts USING (receipt_id)
