-- uses: fct_receipts
SELECT receipt_id, rewards_receipt_status AS status FROM fct_receipts
