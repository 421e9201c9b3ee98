-- uses: dim_brands
WITH RECURSIVE pairs AS (
    SELECT DISTINCT barcode, description
    FROM stg_items
    WHERE barcode NOT IN ('', 'UNKNOWN') AND description NOT IN ('', 'ITEM NOT FOUND')
),
sources AS (SELECT barcode, name FROM dim_brands WHERE name <> 'UNKNOWN'),
ambiguous AS (
    SELECT description
    FROM pairs
    JOIN sources USING (barcode)
    GROUP BY ALL
    HAVING count(DISTINCT name) > 1
),
neighbours AS (
    SELECT DISTINCT a.barcode, b.barcode AS neighbour
    FROM pairs a
    JOIN pairs b USING (description)
    ANTI JOIN ambiguous USING (description)
),
reached(barcode, brand_name, hops) USING KEY (barcode) AS (
    SELECT barcode, name, 0 FROM sources
    UNION ALL
    SELECT neighbour, min(brand_name), min(hops) + 1
    FROM reached
    JOIN neighbours USING (barcode)
    WHERE neighbour NOT IN (SELECT barcode FROM recurring.reached)
    GROUP BY neighbour
)
FROM reached WHERE hops > 0
