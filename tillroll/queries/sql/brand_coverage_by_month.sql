-- uses: ruled_items, dated_receipts
SELECT
    scan_month,
    CASE
        WHEN barcode IN (SELECT barcode FROM stg_brands) THEN 'barcode'
        WHEN rule_id IS NOT NULL THEN 'keyword'
        WHEN barcode IS NOT NULL THEN 'unlisted_barcode'
        ELSE 'no_barcode'
    END AS attribution,
    count(*) AS line_count,
    sum(final_price)::DECIMAL(20, 2) AS spend,
    count(*) / sum(count(*)) OVER (PARTITION BY scan_month) AS line_share
FROM ruled_items
LEFT JOIN dated_receipts USING (receipt_id)
GROUP BY 1, 2
