-- uses: newest_messages
SELECT
    rewards_receipt_status,
    count(*) AS receipt_count,
    sum(purchased_item_count)::BIGINT AS total_items_purchased,
    avg(total_spent) AS avg_spend
FROM newest_messages
GROUP BY ALL
