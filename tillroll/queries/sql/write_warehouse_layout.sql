-- uses: fct_receipts, dim_brands
SELECT 'user_id' AS lookup, count(*) AS row_count, sum(total_spent)::DECIMAL(20, 2) AS amount
FROM fct_receipts WHERE user_id = (SELECT max(user_id) FROM fct_receipts)
UNION ALL
SELECT 'purchase_date', count(*), sum(total_spent)::DECIMAL(20, 2)
FROM fct_receipts WHERE date_trunc('month', timezone('UTC', purchase_date)) = DATE '2024-03-01'
UNION ALL
SELECT 'status', count(*), sum(total_spent)::DECIMAL(20, 2)
FROM fct_receipts WHERE rewards_receipt_status = 'REJECTED'
UNION ALL
SELECT 'barcode', count(*), sum(final_price)::DECIMAL(20, 2)
FROM stg_items WHERE barcode = (SELECT max(barcode) FROM stg_items)
UNION ALL
SELECT 'brand_id', count(*), NULL
FROM dim_brands WHERE brand_id = (SELECT max(brand_id) FROM dim_brands)
