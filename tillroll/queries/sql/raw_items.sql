-- Every element of the item list of every usable receipt document.
-- uses: raw_documents
SELECT
    source,
    line_id,
    id AS receipt_id,
    unnest(range(len(elements)))::INTEGER AS position,
    unnest(elements) AS item
FROM (
    SELECT *, json_extract(doc, '$.rewardsReceiptItemList[*]') AS elements
    FROM raw_documents
    WHERE source LIKE 'receipt%' AND id IS NOT NULL
)
