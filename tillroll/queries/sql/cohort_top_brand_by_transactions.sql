-- uses: known_user_brands
SELECT brand_name, total_transactions
FROM known_user_brands
ORDER BY total_transactions DESC, brand_name
LIMIT 1
