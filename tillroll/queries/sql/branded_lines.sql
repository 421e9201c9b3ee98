-- Every line that has a receipt and a brand.
-- uses: dated_receipts, typed_items, dim_brands
SELECT * EXCLUDE (name), name AS brand_name
FROM typed_items
JOIN dated_receipts USING (receipt_id)
JOIN dim_brands USING (barcode)
