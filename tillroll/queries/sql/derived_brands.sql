-- The values of every usable brand document before missing text is filled in.
-- DuckDB has no Unicode decomposition, so the caller must register a function nfkd(text).
-- uses: raw_documents, raw_makers
WITH fields AS (
    SELECT
        *,
        [
            if(json_type(doc, path) = 'VARCHAR', nullif(doc ->> path, ''), NULL)
            FOR path IN ['/name', '/category', '/brandCode', '/categoryCode', '/barcode']
        ] AS texts
    FROM raw_documents
    WHERE source = 'brand_export' AND id IS NOT NULL
),
normalised AS (
    SELECT
        *,
        [
            regexp_replace(
                regexp_replace(
                    replace(nfkd(t), '&', 'and'), '[^A-Za-z0-9\x09-\x0d\x1c-\x20]', '', 'g'
                ),
                '^[^A-Za-z0-9]+|[^A-Za-z0-9]+$', '', 'g'
            )
            FOR t IN texts
        ] AS plain
    FROM fields
)
SELECT
    line_id,
    id AS brand_id,
    texts[5] AS barcode,
    if(texts[3] NOT SIMILAR TO '\p{Nd}+', plain[3], upper(plain[1])) AS brand_code,
    plain[2] AS category,
    replace(coalesce(texts[4], upper(plain[2])), ' ', '_') AS category_code,
    cpg_id,
    cpg_ref,
    CASE coalesce(json_type(doc, '/topBrand'), 'absent')
        WHEN 'absent' THEN false
        WHEN 'BOOLEAN' THEN (doc ->> '/topBrand') = 'true'
    END AS top_brand,
    plain[1] AS name
FROM normalised
JOIN raw_makers USING (line_id)
