-- The cleaned values of every usable user document.
-- uses: raw_documents
WITH fields AS (
    SELECT
        *,
        [
            if(ms BETWEEN -62135596800000 AND 253402300799999, make_timestamptz(ms * 1000), NULL)
            FOR ms IN [
                if(
                    json_type(doc, path) IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> path AS BIGINT),
                    NULL
                )
                FOR path IN ['/createdDate/$date', '/lastLogin/$date']
            ]
        ] AS dates
    FROM raw_documents
    WHERE source = 'user_export' AND id IS NOT NULL
)
SELECT
    line_id,
    id AS user_id,
    dates[1] AS created_date,
    dates[2] AS last_login,
    CASE coalesce(json_type(doc, '/state'), 'absent')
        WHEN 'absent' THEN 'UNKNOWN'
        WHEN 'VARCHAR' THEN doc ->> '/state'
    END AS state,
    'CONSUMER' AS role,
    if(json_type(doc, '/active') = 'BOOLEAN', (doc ->> '/active') = 'true', NULL) AS active
FROM fields
