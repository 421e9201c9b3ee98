-- uses: cleaned_cells
WITH columns AS (
    SELECT 'receipts' AS dataset, column_name, column_type FROM (DESCRIBE FROM cleaned_receipts)
    UNION ALL SELECT 'items', column_name, column_type FROM (DESCRIBE FROM cleaned_items)
    UNION ALL SELECT 'brands', column_name, column_type FROM (DESCRIBE FROM cleaned_brands)
    UNION ALL SELECT 'users', column_name, column_type FROM (DESCRIBE FROM cleaned_users)
)
SELECT
    dataset,
    unnest(['csv', 'json']) AS file_format,
    column_name,
    count(c.dataset) AS row_count,
    count(c.dataset) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(column_type = 'VARCHAR', coalesce(sum(length(cell)), 0)::BIGINT, NULL) AS char_count
FROM columns
LEFT JOIN cleaned_cells c USING (dataset, column_name)
GROUP BY dataset, column_name, column_type
