-- The staged receipts with whole seconds and whole counts.
SELECT
    receipt_id,
    date_trunc('second', COLUMNS('date') + INTERVAL 500 MILLISECONDS),
    round(COLUMNS('_earned$|_count$'))::INTEGER,
    total_spent,
    rewards_receipt_status,
    user_id,
    bonus_points_earned_reason
FROM stg_receipts
