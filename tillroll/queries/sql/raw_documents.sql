-- Every export line and feed message, with its JSON object and its id where it has them.
WITH lines AS (
    SELECT 'receipt_export' AS source, line_id, doc FROM receipt_export
    UNION ALL SELECT 'brand_export', line_id, doc FROM brand_export
    UNION ALL SELECT 'user_export', line_id, doc FROM user_export
    UNION ALL SELECT DISTINCT 'receipt_feed', message_id, doc FROM receipt_feed
),
objects AS (
    SELECT
        source,
        line_id,
        CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
    FROM lines
)
SELECT *, if(json_type(doc, '/_id/$oid') = 'VARCHAR', doc ->> '/_id/$oid', NULL) AS id
FROM objects
