-- Each receipt with the totals of its lines.
-- uses: fct_receipts, typed_items
SELECT *
FROM fct_receipts
LEFT JOIN (
    SELECT
        receipt_id,
        count(*) AS line_count,
        sum(quantity_purchased)::BIGINT AS actual_count,
        sum(final_price)::DECIMAL(20, 2) AS line_total
    FROM typed_items
    GROUP BY ALL
) USING (receipt_id)
