-- uses: parsed_items
SELECT line_id, receipt_id, position, barcode FROM parsed_items WHERE source = 'receipt_export'
