-- uses: feed_receipts
SELECT
    timezone('UTC', date_scanned)::DATE AS scan_day,
    count(*) FILTER (NOT late) AS on_time_messages,
    count(*) FILTER (late) AS late_messages,
    count(DISTINCT receipt_id) FILTER (NOT late) AS receipt_count,
    count(DISTINCT user_id) FILTER (NOT late) AS user_count
FROM (
    SELECT *, published_at > date_scanned + INTERVAL 72 HOURS AS late
    FROM feed_receipts
    JOIN (SELECT DISTINCT message_id, published_at FROM receipt_feed) USING (message_id)
    WHERE date_scanned IS NOT NULL
)
GROUP BY scan_day
