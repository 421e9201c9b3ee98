SELECT receipt_id, '$' || total_spent AS total FROM stg_receipts
