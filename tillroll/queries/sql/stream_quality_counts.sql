-- uses: feed_receipts, feed_items
WITH lines AS (
    SELECT
        message_id,
        sum(quantity_purchased) AS quantity,
        count(*) FILTER (barcode IS NULL OR barcode NOT IN (SELECT barcode FROM stg_brands))
            AS unbranded
    FROM feed_items
    GROUP BY message_id
)
SELECT
    timezone('UTC', published_at)::DATE AS published_day,
    count(*) AS message_count,
    count(*) - count(receipt_id) AS unusable,
    count(receipt_id) FILTER (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM stg_users))
        AS orphaned,
    count(*) FILTER (
        greatest(create_date, purchase_date) > date_scanned OR finished_date < date_scanned
    )
        AS bad_dates,
    count(*) FILTER (least(total_spent, purchased_item_count, points_earned) < 0)
        AS negative_values,
    count(*) FILTER (purchased_item_count <> quantity) AS count_mismatches,
    coalesce(sum(unbranded), 0)::BIGINT AS unbranded_items
FROM (SELECT DISTINCT message_id, published_at FROM receipt_feed)
LEFT JOIN feed_receipts USING (message_id)
LEFT JOIN lines USING (message_id)
GROUP BY published_day
