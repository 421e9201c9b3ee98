-- uses: brand_ranks
SELECT now.*, past.brand_rank AS previous_rank
FROM brand_ranks now
LEFT JOIN brand_ranks past
    ON past.brand_name = now.brand_name AND past.scan_month + INTERVAL 1 MONTH = now.scan_month
WHERE now.brand_rank <= 5
