WITH cells AS (
    UNPIVOT (
        SELECT 'stg_users' AS table_name, user_id AS row_key, user_id, state, role FROM stg_users
    )
    ON COLUMNS(* EXCLUDE (table_name, row_key))
    UNION ALL
    (UNPIVOT (
        SELECT 'stg_receipts' AS table_name, receipt_id AS row_key, COLUMNS('_id$|status|reason')
        FROM stg_receipts
    ) ON COLUMNS(* EXCLUDE (table_name, row_key)))
    UNION ALL
    (UNPIVOT (
        SELECT 'stg_items' AS table_name, receipt_id AS row_key, COLUMNS('_id$|barcode|description')
        FROM stg_items
    ) ON COLUMNS(* EXCLUDE (table_name, row_key)))
    UNION ALL
    (UNPIVOT (
        SELECT 'stg_brands' AS table_name, brand_id AS row_key, * EXCLUDE (top_brand)
        FROM stg_brands
    ) ON COLUMNS(* EXCLUDE (table_name, row_key)))
)
SELECT
    table_name,
    row_key,
    name AS column_name,
    if(name = 'partner_item_id', 'not_an_integer', 'too_long') AS problem,
    length(value)::INTEGER AS value_length
FROM cells
WHERE CASE name
    WHEN 'partner_item_id' THEN value NOT SIMILAR TO '[0-9]{1,9}'
    WHEN 'bonus_points_earned_reason' THEN strlen(value) > 65535
    WHEN 'state' THEN length(value) > 7
    WHEN 'role' THEN length(value) > 10
    WHEN 'rewards_receipt_status' THEN length(value) > 50
    WHEN 'category_code' THEN length(value) > 225
    ELSE length(value) > 255
END
