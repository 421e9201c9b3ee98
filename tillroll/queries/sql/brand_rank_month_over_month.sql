-- uses: brand_ranks
WITH latest AS (SELECT max(scan_month) AS scan_month FROM dated_receipts),
earlier AS (
    SELECT coalesce(max(scan_month), (FROM latest)) AS scan_month
    FROM dated_receipts
    WHERE scan_month + INTERVAL 1 MONTH = (FROM latest)
)
SELECT brand_name, now.brand_rank AS current_rank, past.brand_rank AS previous_rank
FROM (FROM brand_ranks SEMI JOIN latest USING (scan_month) WHERE brand_rank <= 5) now
FULL JOIN (FROM brand_ranks SEMI JOIN earlier USING (scan_month) WHERE brand_rank <= 5) past
    USING (brand_name)
ORDER BY current_rank NULLS FIRST, brand_name
