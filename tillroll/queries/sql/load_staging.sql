-- uses: cleaned_cells
WITH sizes AS (
    SELECT 'receipts' AS dataset, count(*) AS record_count, count(DISTINCT r) AS distinct_rows
    FROM cleaned_receipts r
    UNION ALL SELECT 'items', count(*), count(DISTINCT r) FROM cleaned_items r
    UNION ALL SELECT 'brands', count(*), count(DISTINCT r) FROM cleaned_brands r
    UNION ALL SELECT 'users', count(*), count(DISTINCT r) FROM cleaned_users r
)
SELECT
    'stg_' || dataset AS table_name,
    record_count,
    distinct_rows,
    (SELECT count(*) FROM cleaned_cells c WHERE c.dataset = sizes.dataset AND cell IS NULL)
        AS null_values
FROM sizes
