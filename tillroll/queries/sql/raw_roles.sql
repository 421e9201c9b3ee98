-- uses: raw_documents
SELECT
    line_id,
    if(json_type(doc, '/role') = 'VARCHAR', doc ->> '/role', NULL) AS exported_role,
    'CONSUMER' AS role
FROM raw_documents
WHERE source = 'user_export' AND id IS NOT NULL
