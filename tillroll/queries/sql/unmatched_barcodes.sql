WITH unlisted AS (FROM stg_items ANTI JOIN stg_brands USING (barcode) WHERE barcode IS NOT NULL),
usual AS (
    SELECT DISTINCT ON (barcode) barcode, description AS top_description
    FROM unlisted
    WHERE description NOT IN ('', 'ITEM NOT FOUND')
    GROUP BY barcode, description
    ORDER BY barcode, count(*) DESC, description
)
SELECT
    u.barcode,
    count(*) AS line_count,
    count(DISTINCT receipt_id) AS receipt_count,
    sum(final_price)::DECIMAL(20, 2) AS spend,
    top_description,
    (
        SELECT min(b.barcode)
        FROM stg_brands b
        WHERE ltrim(trim(b.barcode, ' '), '0') = nullif(ltrim(trim(u.barcode, ' '), '0'), '')
    ) AS repaired_barcode
FROM unlisted u
LEFT JOIN usual USING (barcode)
GROUP BY u.barcode, top_description
