-- Every value of the four cleaned datasets, as text.
-- uses: cleaned_receipts, cleaned_items, cleaned_brands, cleaned_users
SELECT 'receipts' AS dataset, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned_receipts)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'items', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned_items)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'brands', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned_brands)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'users', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned_users)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
