-- uses: parsed_receipts, parsed_items, cleaned_brands, cleaned_users
WITH users AS (
    FROM (SELECT DISTINCT * FROM cleaned_users) QUALIFY count(*) OVER (PARTITION BY user_id) = 1
),
entries AS (
    FROM (SELECT DISTINCT * FROM cleaned_brands) QUALIFY count(*) OVER (PARTITION BY brand_id) = 1
),
item_lists AS (
    SELECT
        line_id,
        list(
            struct_pack(
                barcode, description, final_price, item_price, quantity_purchased, partner_item_id
            )
            ORDER BY position
        ) AS items
    FROM parsed_items
    WHERE source = 'receipt_export'
    GROUP BY line_id
),
receipts AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (line_id)
        FROM parsed_receipts
        LEFT JOIN item_lists USING (line_id)
        WHERE source = 'receipt_export'
    )
    QUALIFY count(*) OVER (PARTITION BY receipt_id) = 1
),
lines AS (SELECT unnest(items, recursive := true) FROM receipts),
brands AS (
    SELECT DISTINCT ON (barcode) name
    FROM (
        SELECT
            e.*,
            count_if(contains(upper(description), upper(brand_code)) IS TRUE) > 0 AS confirmed
        FROM entries e
        LEFT JOIN lines USING (barcode)
        GROUP BY ALL
    )
    ORDER BY barcode, confirmed DESC, brand_id
)
SELECT
    'dim_users' AS table_name,
    count(*) AS record_count,
    count(DISTINCT state) AS distinct_count,
    NULL::DECIMAL(20, 2) AS amount
FROM users
UNION ALL
SELECT 'fct_receipts', count(*), count(DISTINCT user_id),
    sum(TRY_CAST(round(total_spent, 2) AS DECIMAL(10, 2)))::DECIMAL(20, 2)
FROM receipts
UNION ALL
SELECT 'fct_items', count(*), count(DISTINCT barcode),
    sum(TRY_CAST(round(final_price, 2) AS DECIMAL(10, 2)))::DECIMAL(20, 2)
FROM lines
UNION ALL
SELECT 'dim_brands', count(*), count(DISTINCT name), NULL
FROM brands
