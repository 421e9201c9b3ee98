-- uses: upsert_receipts, replace_changed_items, dim_brands
SELECT
    date_trunc('month', timezone('UTC', date_scanned))::DATE AS scan_month,
    name AS brand_name,
    count(DISTINCT receipt_id) AS receipt_count,
    count(*) AS line_count,
    sum(final_price)::DECIMAL(20, 2) AS spend
FROM replace_changed_items
JOIN upsert_receipts USING (receipt_id)
JOIN dim_brands USING (barcode)
WHERE date_scanned IS NOT NULL
GROUP BY ALL
