-- Each brand's lines on known users' receipts, and those receipts' totals once per line.
-- uses: branded_lines, dim_users
SELECT brand_name, sum(total_spent) AS spend, count(*) AS total_transactions
FROM branded_lines
SEMI JOIN dim_users USING (user_id)
WHERE (SELECT count(created_date) > 0 FROM dim_users)
GROUP BY brand_name
