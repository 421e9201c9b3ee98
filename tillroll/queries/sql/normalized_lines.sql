-- DuckDB has no Unicode decomposition, so the caller must register a function nfkd(text).
SELECT
    receipt_id,
    description,
    regexp_replace(
        regexp_replace(
            replace(nfkd(nullif(description, '')), '&', 'and'), '[^A-Za-z0-9\x09-\x0d\x1c-\x20]',
            '', 'g'
        ),
        '^[^A-Za-z0-9]+|[^A-Za-z0-9]+$', '', 'g'
    ) AS normalized
FROM stg_items
