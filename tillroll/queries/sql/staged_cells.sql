-- Every value of the four staging tables, as text.
SELECT 'stg_users' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_users)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_receipts', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_receipts)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_items', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_items)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_brands', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_brands)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
