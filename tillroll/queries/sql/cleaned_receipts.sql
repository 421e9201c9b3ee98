-- uses: parsed_receipts
SELECT * EXCLUDE (source, line_id) FROM parsed_receipts WHERE source = 'receipt_export'
