-- uses: parsed_receipts
SELECT
    line_id,
    if(json_type(doc, '/totalSpent') = 'VARCHAR', doc ->> '/totalSpent', NULL) AS as_text,
    total_spent
FROM parsed_receipts
JOIN raw_documents USING (source, line_id)
WHERE source = 'receipt_export'
