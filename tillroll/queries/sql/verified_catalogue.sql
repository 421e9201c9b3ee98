SELECT
    b.*,
    coalesce(bool_or(contains(upper(i.description), upper(b.brand_code))), false) AS is_verified
FROM stg_brands b
LEFT JOIN stg_items i USING (barcode)
GROUP BY ALL
