-- uses: scanned_purchases
SELECT
    receipt_id,
    first_value(receipt_id) OVER scans AS original_receipt_id,
    (user_id = first_value(user_id) OVER scans) IS TRUE AS same_user
FROM scanned_purchases
WINDOW scans AS (PARTITION BY purchase ORDER BY date_scanned NULLS LAST, receipt_id)
QUALIFY row_number() OVER scans > 1
