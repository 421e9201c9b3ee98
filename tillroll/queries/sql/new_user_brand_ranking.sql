-- uses: branded_lines, dim_users
WITH new_users AS (
    FROM dim_users
    QUALIFY timezone('UTC', created_date)
        >= date_trunc('month', max(timezone('UTC', created_date)) OVER ()) - INTERVAL 6 MONTHS
)
SELECT
    brand_name,
    sum(final_price)::DECIMAL(20, 2) AS spend,
    count(DISTINCT receipt_id) AS receipt_count,
    count(DISTINCT user_id) AS user_count,
    dense_rank() OVER (ORDER BY spend DESC NULLS LAST)::INTEGER AS spend_rank,
    dense_rank() OVER (ORDER BY receipt_count DESC)::INTEGER AS receipt_rank
FROM branded_lines
SEMI JOIN new_users USING (user_id)
GROUP BY brand_name
