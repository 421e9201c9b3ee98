-- uses: derived_brands
SELECT line_id, category_code FROM derived_brands
