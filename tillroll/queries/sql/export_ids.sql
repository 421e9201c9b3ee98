-- uses: raw_documents
SELECT source, line_id, id AS object_id FROM raw_documents WHERE source <> 'receipt_feed'
