SELECT receipt_id, total_spent
FROM stg_receipts
ORDER BY total_spent DESC NULLS LAST, receipt_id
LIMIT 5
