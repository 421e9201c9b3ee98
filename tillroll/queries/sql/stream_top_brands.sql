-- uses: newest_messages, feed_items, dim_brands
SELECT
    date_trunc('month', timezone('UTC', date_scanned))::DATE AS scan_month,
    name AS brand_name,
    count(DISTINCT receipt_id) AS receipt_count,
    dense_rank() OVER (PARTITION BY scan_month ORDER BY receipt_count DESC)::INTEGER AS brand_rank
FROM newest_messages
JOIN feed_items USING (message_id, receipt_id)
JOIN dim_brands USING (barcode)
WHERE date_scanned IS NOT NULL
GROUP BY scan_month, brand_name
QUALIFY brand_rank <= 5
