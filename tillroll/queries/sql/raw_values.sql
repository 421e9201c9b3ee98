-- Every value below the top of every export document, with its path and its JSON type.
-- uses: raw_documents
WITH RECURSIVE nested AS (
    SELECT source, line_id, NULL::VARCHAR AS path, doc::JSON AS value, 0 AS depth, false AS in_array
    FROM raw_documents
    WHERE doc IS NOT NULL AND source <> 'receipt_feed'
    UNION ALL
    SELECT
        source,
        line_id,
        if(
            json_type(nested.value) = 'ARRAY', nested.path || '[]',
            concat_ws('.', nested.path, child.key)
        ),
        coalesce(child.value, 'null'::JSON),
        depth + 1,
        in_array OR json_type(nested.value) = 'ARRAY'
    FROM nested, json_each(nested.value) child
    WHERE json_type(nested.value) IN ('ARRAY', 'OBJECT')
)
SELECT
    *,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS json_type
FROM nested
WHERE depth > 0
