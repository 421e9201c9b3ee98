-- uses: raw_documents
SELECT line_id, doc ->> '/cpg/$id/$oid' AS "cpg_$id_$oid", doc ->> '/cpg/$ref' AS "cpg_$ref"
FROM raw_documents
WHERE source = 'brand_export' AND id IS NOT NULL
