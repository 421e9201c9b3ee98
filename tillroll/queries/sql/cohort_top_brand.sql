-- uses: known_user_brands
SELECT brand_name, '$' || spend AS total_spend, total_transactions
FROM known_user_brands
ORDER BY spend DESC NULLS LAST, total_transactions DESC, brand_name
LIMIT 1
