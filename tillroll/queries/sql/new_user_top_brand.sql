-- uses: branded_lines, recent_signups
SELECT brand_name, '$' || sum(total_spent) AS total_spend, count(*) AS total_transactions
FROM branded_lines
SEMI JOIN recent_signups USING (user_id)
GROUP BY brand_name
ORDER BY sum(total_spent) DESC NULLS LAST, brand_name
LIMIT 1
