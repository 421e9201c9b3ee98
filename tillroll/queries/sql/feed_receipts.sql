-- Each usable message once, with its receipt in the model's types.
-- uses: parsed_receipts
SELECT
    line_id AS message_id,
    receipt_id,
    date_trunc('second', COLUMNS('date') + INTERVAL 500 MILLISECONDS),
    TRY_CAST(round(COLUMNS('_earned$|_count$')) AS INTEGER),
    TRY_CAST(round(total_spent, 2) AS DECIMAL(10, 2)) AS total_spent,
    if(rewards_receipt_status = 'FINISHED', 'ACCEPTED', rewards_receipt_status)
        AS rewards_receipt_status,
    user_id,
    bonus_points_earned_reason
FROM parsed_receipts
WHERE source = 'receipt_feed'
