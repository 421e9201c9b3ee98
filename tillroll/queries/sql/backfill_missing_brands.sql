WITH phrases AS (
    SELECT DISTINCT upper(trim(regexp_replace(brand_code, '[^A-Za-z0-9]+', ' ', 'g'))) AS phrase
    FROM stg_brands
),
texts AS (
    SELECT
        barcode,
        upper(regexp_replace(' ' || description || ' ', '[^A-Za-z0-9]+', ' ', 'g')) AS spaced,
        count(*) AS lines,
        sum(count(*)) OVER (PARTITION BY barcode)::BIGINT AS line_count
    FROM stg_items
    ANTI JOIN stg_brands USING (barcode)
    WHERE barcode IS NOT NULL
    GROUP BY 1, 2
)
SELECT DISTINCT ON (barcode)
    barcode,
    phrase AS brand_code,
    sum(lines)::BIGINT AS supporting_lines,
    line_count
FROM texts
JOIN phrases ON phrase NOT IN ('', 'UNKNOWN') AND contains(spaced, ' ' || phrase || ' ')
GROUP BY barcode, phrase, line_count
ORDER BY barcode, supporting_lines DESC, length(phrase) DESC, phrase
