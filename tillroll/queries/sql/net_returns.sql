SELECT receipt_id, sum(final_price)::DECIMAL(20, 2) AS line_total
FROM stg_items
GROUP BY receipt_id
HAVING line_total < 0
