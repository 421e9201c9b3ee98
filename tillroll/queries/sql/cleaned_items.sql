-- uses: parsed_items
SELECT * EXCLUDE (source, line_id, position) FROM parsed_items WHERE source = 'receipt_export'
