-- uses: parsed_brands
SELECT * EXCLUDE (line_id) FROM parsed_brands
