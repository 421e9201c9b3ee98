SELECT
    receipt_id,
    description,
    CASE
        WHEN regexp_matches(lower(description), 'milk|yogurt') THEN 'Dairy'
        WHEN regexp_matches(lower(description), 'juice|cola') THEN 'Drinks'
        ELSE description
    END AS label
FROM stg_items
