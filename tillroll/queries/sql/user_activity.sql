-- uses: dim_users, dated_receipts
SELECT
    user_id,
    active,
    count(receipt_id) AS receipt_count,
    sum(total_spent)::DECIMAL(20, 2) AS total_spent,
    max(date_scanned) AS last_scan,
    (date_trunc('month', timezone('UTC', last_login)) = DATE '2024-06-01') IS TRUE AS recent_login,
    bool_or(scan_month = DATE '2024-06-01') IS TRUE AS recent_scan
FROM dim_users
LEFT JOIN dated_receipts USING (user_id)
GROUP BY user_id, active, last_login
