-- uses: dim_brands, parsed_brands
WITH entries AS (
    SELECT DISTINCT ON (brand_id) * EXCLUDE (line_id)
    FROM (FROM parsed_brands UNION ALL SELECT NULL, * FROM stg_brands)
    ORDER BY brand_id, line_id DESC NULLS LAST
),
owners AS (
    SELECT DISTINCT ON (barcode) barcode, * EXCLUDE (barcode, confirmed)
    FROM (
        SELECT e.*, bool_or(contains(upper(description), upper(brand_code))) IS TRUE AS confirmed
        FROM entries e
        LEFT JOIN stg_items USING (barcode)
        GROUP BY ALL
    )
    ORDER BY barcode, confirmed DESC, brand_id
)
SELECT
    owners.*,
    CASE
        WHEN dim_brands.barcode IS NULL THEN 'inserted'
        WHEN owners IS DISTINCT FROM dim_brands THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM owners
LEFT JOIN dim_brands ON dim_brands.barcode = owners.barcode
