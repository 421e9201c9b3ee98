-- uses: fct_receipts
SELECT
    user_id,
    count(*) AS receipt_count,
    sum(total_spent)::DECIMAL(20, 2) AS total_spent,
    min(date_scanned) AS first_scan,
    max(date_scanned) AS last_scan
FROM fct_receipts
ANTI JOIN stg_users USING (user_id)
GROUP BY user_id
