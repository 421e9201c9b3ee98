-- uses: staged_cells
SELECT
    table_name,
    column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(data_type)
    END AS data_type,
    count(c.column_name) - count(cell) AS null_count,
    count(cell) AS non_null_count
FROM information_schema.columns
LEFT JOIN staged_cells c USING (table_name, column_name)
WHERE starts_with(table_name, 'stg_')
GROUP BY ALL
