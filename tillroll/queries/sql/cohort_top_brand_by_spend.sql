-- uses: known_user_brands
SELECT brand_name, '$' || spend AS total_spend
FROM known_user_brands
ORDER BY spend DESC NULLS LAST, brand_name
LIMIT 1
