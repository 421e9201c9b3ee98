-- A value is bad if the document holds something there and cleaning makes a null of it.
-- uses: raw_documents, raw_items, parsed_receipts, parsed_items, parsed_users
WITH lines AS (FROM raw_documents WHERE source <> 'receipt_feed'),
dates AS (
    SELECT
        source,
        line_id,
        unnest(doc -> [
            'createDate', 'dateScanned', 'finishedDate',
            'modifyDate', 'pointsAwardedDate', 'purchaseDate'
        ]) AS given,
        unnest(
            [
                create_date, date_scanned, finished_date,
                modify_date, points_awarded_date, purchase_date
            ]
        ) AS cleaned
    FROM lines JOIN parsed_receipts USING (source, line_id)
    UNION ALL
    SELECT
        source,
        line_id,
        unnest(doc -> ['createdDate', 'lastLogin']),
        unnest([created_date, last_login])
    FROM lines JOIN parsed_users USING (line_id)
    WHERE source = 'user_export'
),
numbers AS (
    SELECT
        source,
        line_id,
        unnest(doc -> ['bonusPointsEarned', 'pointsEarned', 'purchasedItemCount', 'totalSpent'])
            AS given,
        unnest([bonus_points_earned, points_earned, purchased_item_count, total_spent]) AS cleaned
    FROM lines JOIN parsed_receipts USING (source, line_id)
    UNION ALL
    SELECT
        source,
        line_id,
        unnest(item -> ['finalPrice', 'itemPrice', 'quantityPurchased']),
        unnest([final_price, item_price, quantity_purchased])
    FROM raw_items JOIN parsed_items USING (source, line_id, position)
    WHERE source = 'receipt_export'
)
SELECT source, line_id, if(doc IS NULL, 'not_an_object', 'missing_id') AS problem
FROM lines
WHERE id IS NULL
UNION
SELECT source, line_id, 'repeated_id' FROM lines WHERE id IS NOT NULL
QUALIFY line_id > min(line_id) OVER (PARTITION BY source, id)
UNION
SELECT source, line_id, 'bad_date'
FROM dates
WHERE cleaned IS NULL AND given::VARCHAR NOT IN ('null', '{}')
UNION
SELECT source, line_id, 'bad_number'
FROM numbers
WHERE cleaned IS NULL AND given::VARCHAR NOT IN ('null', '""')
UNION
SELECT source, line_id, 'bad_flag'
FROM lines
WHERE id IS NOT NULL
    AND json_type(
        doc, CASE source WHEN 'user_export' THEN '/active' WHEN 'brand_export' THEN '/topBrand' END
    )
        NOT IN ('NULL', 'BOOLEAN')
