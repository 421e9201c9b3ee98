-- uses: receipts_in_model_types
SELECT * REPLACE (
    if(rewards_receipt_status = 'FINISHED', 'ACCEPTED', rewards_receipt_status)
        AS rewards_receipt_status
)
FROM receipts_in_model_types
