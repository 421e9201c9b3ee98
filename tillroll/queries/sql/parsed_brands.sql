-- The cleaned values of every usable brand document.
-- uses: derived_brands
SELECT
    line_id,
    coalesce(nullif(COLUMNS(* EXCLUDE (line_id, top_brand, name)), ''), 'UNKNOWN'),
    top_brand,
    coalesce(nullif(name, ''), 'UNKNOWN') AS name
FROM derived_brands
