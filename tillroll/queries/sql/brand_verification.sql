-- uses: verified_catalogue
SELECT
    brand_id,
    barcode,
    is_verified,
    count(*) OVER (PARTITION BY barcode) AS candidates,
    row_number() OVER (PARTITION BY barcode ORDER BY is_verified DESC, brand_id)::INTEGER
        AS candidate_rank
FROM verified_catalogue
