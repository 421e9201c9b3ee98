-- The line fact without its generated ids.
SELECT * REPLACE (
    round(quantity_purchased)::INTEGER AS quantity_purchased,
    if(partner_item_id SIMILAR TO '[0-9]{1,9}', TRY_CAST(partner_item_id AS INTEGER), NULL)
        AS partner_item_id
)
FROM stg_items
