SELECT
    barcode,
    count(*) AS line_count,
    count(final_price) AS priced_lines,
    sum(final_price)::DECIMAL(20, 2) AS spend,
    avg(final_price) AS mean_price
FROM stg_items
GROUP BY barcode
