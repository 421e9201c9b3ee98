SELECT receipt_id, barcode, item_price, median_price
FROM stg_items
JOIN (
    SELECT barcode, list_sort(list(item_price))[(count(*) + 1) // 2] AS median_price
    FROM stg_items
    WHERE item_price > 0 AND barcode NOT IN ('', 'UNKNOWN')
    GROUP BY barcode
    HAVING count(*) >= 5
) USING (barcode)
WHERE item_price > 0 AND (item_price > 5 * median_price OR 5 * item_price < median_price)
