SELECT 'Items without Brands' AS test, count(*) AS count
FROM stg_items
ANTI JOIN stg_brands USING (barcode)
