-- uses: newest_messages
SELECT receipt_id, rewards_receipt_status, modify_date, total_spent, user_id, first_status, versions
FROM newest_messages
JOIN (
    SELECT
        receipt_id,
        first(rewards_receipt_status ORDER BY modify_date NULLS FIRST, message_id) AS first_status,
        count(*) AS versions
    FROM feed_receipts
    GROUP BY receipt_id
) USING (receipt_id)
