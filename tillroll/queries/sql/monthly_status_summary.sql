-- uses: dated_receipts
SELECT
    scan_month,
    rewards_receipt_status,
    count(*) AS receipt_count,
    count(DISTINCT user_id) AS user_count,
    sum(purchased_item_count)::BIGINT AS total_items_purchased,
    sum(points_earned)::BIGINT AS points_earned,
    sum(total_spent)::DECIMAL(20, 2) AS total_spent,
    avg(total_spent) AS avg_spend
FROM dated_receipts
GROUP BY ALL
