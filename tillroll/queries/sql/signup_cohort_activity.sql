-- uses: dim_users, dated_receipts
WITH members AS (
    SELECT
        user_id,
        date_trunc('month', timezone('UTC', created_date))::DATE AS signup_month,
        count(*) OVER (PARTITION BY signup_month) AS cohort_users
    FROM dim_users
)
SELECT
    signup_month,
    date_diff('month', signup_month, scan_month)::INTEGER AS months_since,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(*) AS receipt_count,
    sum(total_spent)::DECIMAL(20, 2) AS total_spent
FROM members
JOIN dated_receipts USING (user_id)
WHERE scan_month >= signup_month
GROUP BY ALL
