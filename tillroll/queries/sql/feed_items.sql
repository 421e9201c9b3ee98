-- The lines of each usable message, in the model's types.
-- uses: parsed_items
SELECT
    line_id AS message_id,
    receipt_id,
    barcode,
    description,
    TRY_CAST(round(COLUMNS('price'), 2) AS DECIMAL(10, 2)),
    TRY_CAST(round(quantity_purchased) AS INTEGER) AS quantity_purchased,
    if(partner_item_id SIMILAR TO '[0-9]{1,9}', TRY_CAST(partner_item_id AS INTEGER), NULL)
        AS partner_item_id
FROM parsed_items
WHERE source = 'receipt_feed'
