-- uses: raw_documents
SELECT
    line_id,
    if(json_type(doc, '/cpg/$id/$oid') = 'VARCHAR', doc ->> '/cpg/$id/$oid', NULL) AS cpg_id,
    if(json_type(doc, '/cpg/$ref') = 'VARCHAR' AND (doc ->> '/cpg/$ref') <> '', 'Cogs', NULL)
        AS cpg_ref
FROM raw_documents
WHERE source = 'brand_export' AND id IS NOT NULL
