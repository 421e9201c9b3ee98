-- uses: dim_users, fct_receipts
FROM (
    SELECT 'signup' AS event, user_id, created_date AS occurred_at FROM dim_users
    UNION ALL SELECT 'last_login', user_id, last_login FROM dim_users
    UNION ALL SELECT 'scan', user_id, date_scanned FROM fct_receipts
)
WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
