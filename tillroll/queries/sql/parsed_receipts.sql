-- The cleaned values of every usable receipt document, from the export or from the feed.
-- uses: raw_documents
WITH fields AS (
    SELECT
        *,
        [
            if(
                json_type(doc, path) IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> path AS BIGINT),
                NULL
            )
            FOR path IN [
                '/createDate/$date', '/dateScanned/$date', '/finishedDate/$date',
                '/modifyDate/$date', '/pointsAwardedDate/$date', '/purchaseDate/$date'
            ]
        ] AS millis,
        doc ->> ['bonusPointsEarned', 'pointsEarned', 'purchasedItemCount', 'totalSpent']
            AS numerals,
        [
            if(json_type(doc, path) = 'VARCHAR', doc ->> path, NULL)
            FOR path IN ['/rewardsReceiptStatus', '/userId', '/bonusPointsEarnedReason']
        ] AS texts
    FROM raw_documents
    WHERE source LIKE 'receipt%' AND id IS NOT NULL
),
typed AS (
    SELECT
        *,
        [
            if(ms BETWEEN -62135596800000 AND 253402300799999, make_timestamptz(ms * 1000), NULL)
            FOR ms IN millis
        ] AS dates,
        [
            if(
                n SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *',
                TRY_CAST(trim(n) AS DECIMAL(38, 10)),
                NULL
            )
            FOR n IN numerals
        ] AS numbers
    FROM fields
)
SELECT
    source,
    line_id,
    id AS receipt_id,
    dates[1] AS create_date,
    dates[2] AS date_scanned,
    dates[3] AS finished_date,
    dates[4] AS modify_date,
    dates[5] AS points_awarded_date,
    dates[6] AS purchase_date,
    numbers[1] AS bonus_points_earned,
    numbers[2] AS points_earned,
    numbers[3] AS purchased_item_count,
    numbers[4] AS total_spent,
    texts[1] AS rewards_receipt_status,
    texts[2] AS user_id,
    if(json_exists(doc, '/bonusPointsEarnedReason'), texts[3], 'UNKNOWN')
        AS bonus_points_earned_reason
FROM typed
