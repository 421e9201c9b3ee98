-- uses: derived_brands
SELECT line_id, brand_code FROM derived_brands
