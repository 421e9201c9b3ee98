SELECT
    barcode,
    name,
    count(*) AS line_count,
    count(*) FILTER (contains(lower(description), lower(name))) AS mentions
FROM stg_items
JOIN (
    SELECT barcode, min(name) AS name
    FROM stg_brands
    GROUP BY barcode
    HAVING count(DISTINCT name) = 1
) USING (barcode)
GROUP BY ALL
