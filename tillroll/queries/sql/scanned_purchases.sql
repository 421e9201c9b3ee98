-- The receipts that have a purchase date, a total and lines, with all three as one value.
SELECT receipt_id, user_id, date_scanned, (purchase_date, total_spent, lines) AS purchase
FROM stg_receipts
JOIN (
    SELECT
        receipt_id,
        list_sort(list(json_array(barcode, description, final_price, quantity_purchased)::VARCHAR))
            AS lines
    FROM stg_items
    GROUP BY receipt_id
) USING (receipt_id)
WHERE purchase_date IS NOT NULL AND total_spent IS NOT NULL
