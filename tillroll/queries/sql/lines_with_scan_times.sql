-- uses: branded_lines
SELECT receipt_id, date_scanned, barcode, brand_name, final_price FROM branded_lines
