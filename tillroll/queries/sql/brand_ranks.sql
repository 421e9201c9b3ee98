-- Every brand's rank by receipts in every month.
-- uses: branded_lines
SELECT
    scan_month,
    brand_name,
    count(DISTINCT receipt_id) AS receipt_count,
    dense_rank() OVER (PARTITION BY scan_month ORDER BY receipt_count DESC)::INTEGER AS brand_rank
FROM branded_lines
WHERE scan_month IS NOT NULL
GROUP BY scan_month, brand_name
