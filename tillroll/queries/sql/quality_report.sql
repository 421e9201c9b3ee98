-- uses: check_row_counts, check_duplicate_keys, check_orphaned_receipts, check_orphaned_items
-- uses: check_unbranded_items, check_date_order, check_non_negative, check_item_counts
SELECT table_name || ' rows' AS test, record_count AS count, record_count > 0 AS passed
FROM check_row_counts
UNION ALL
SELECT test, count, count = 0
FROM (
    SELECT test, duplicate_count AS count FROM check_duplicate_keys
    UNION ALL FROM check_orphaned_receipts
    UNION ALL FROM check_orphaned_items
    UNION ALL FROM check_unbranded_items
    UNION ALL FROM check_date_order
    UNION ALL FROM check_non_negative
    UNION ALL FROM check_item_counts
)
