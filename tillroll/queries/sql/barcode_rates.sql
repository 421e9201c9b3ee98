SELECT
    receipt_id,
    (((20000000 * count(barcode) + count(*)) // (2 * count(*))) * 0.00001) || '%' AS with_barcode
FROM stg_items
GROUP BY receipt_id
