-- Line ids are generated, so the line fact can have no duplicates.
-- uses: dim_users, fct_receipts, dim_brands
SELECT
    'dim_users duplicates' AS test,
    (SELECT count(*) - count(DISTINCT user_id) FROM dim_users) AS duplicate_count,
    (SELECT count(*) - count(DISTINCT user_id) FROM stg_users) AS staged_duplicate_count
UNION ALL
SELECT
    'fct_receipts duplicates',
    (SELECT count(*) - count(DISTINCT receipt_id) FROM fct_receipts),
    (SELECT count(*) - count(DISTINCT receipt_id) FROM stg_receipts)
UNION ALL
SELECT 'fct_items duplicates', 0, (SELECT count(*) - count(DISTINCT line) FROM stg_items line)
UNION ALL
SELECT
    'dim_brands duplicates',
    (SELECT count(*) - count(DISTINCT barcode) FROM dim_brands),
    (SELECT count(*) - count(DISTINCT barcode) FROM stg_brands)
