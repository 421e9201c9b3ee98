SELECT
    coalesce(nullif(COLUMNS(['receipt_id', 'barcode', 'description']), ''), 'UNKNOWN'),
    final_price,
    item_price,
    quantity_purchased,
    coalesce(nullif(partner_item_id, ''), 'UNKNOWN') AS partner_item_id
FROM stg_items
