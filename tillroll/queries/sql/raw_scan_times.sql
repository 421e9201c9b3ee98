-- uses: parsed_receipts
SELECT line_id, date_scanned FROM parsed_receipts WHERE source = 'receipt_export'
