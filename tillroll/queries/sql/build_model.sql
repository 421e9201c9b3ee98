-- uses: dim_users, fct_receipts, typed_items, dim_brands
SELECT
    'dim_users' AS table_name,
    count(*) AS record_count,
    count(DISTINCT state) AS distinct_count,
    NULL::DECIMAL(20, 2) AS amount
FROM dim_users
UNION ALL
SELECT 'fct_receipts', count(*), count(DISTINCT user_id), sum(total_spent)::DECIMAL(20, 2)
FROM fct_receipts
UNION ALL
SELECT 'fct_items', count(*), count(DISTINCT barcode), sum(final_price)::DECIMAL(20, 2)
FROM typed_items
UNION ALL
SELECT 'dim_brands', count(*), count(DISTINCT name), NULL
FROM dim_brands
