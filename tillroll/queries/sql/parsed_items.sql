-- The cleaned values of every line of every usable receipt document.
-- uses: raw_items
WITH fields AS (
    SELECT
        *,
        [
            if(json_type(item, path) = 'VARCHAR', item ->> path, NULL)
            FOR path IN ['/barcode', '/description', '/partnerItemId']
        ] AS texts,
        [
            if(
                n SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *',
                TRY_CAST(trim(n) AS DECIMAL(38, 10)),
                NULL
            )
            FOR n IN (item ->> ['finalPrice', 'itemPrice', 'quantityPurchased'])
        ] AS numbers
    FROM raw_items
)
SELECT
    source,
    line_id,
    position,
    receipt_id,
    texts[1] AS barcode,
    if(json_exists(item, '/description'), texts[2], 'ITEM NOT FOUND') AS description,
    numbers[1] AS final_price,
    numbers[2] AS item_price,
    numbers[3] AS quantity_purchased,
    texts[3] AS partner_item_id
FROM fields
