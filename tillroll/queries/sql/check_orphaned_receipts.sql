SELECT 'Orphaned Receipts' AS test, count(*) AS count
FROM stg_receipts
ANTI JOIN stg_users USING (user_id)
