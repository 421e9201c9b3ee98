-- uses: verified_catalogue
SELECT DISTINCT ON (barcode) barcode, * EXCLUDE (barcode, is_verified)
FROM verified_catalogue
ORDER BY barcode, is_verified DESC, brand_id
