-- uses: label_descriptions, dated_receipts
SELECT
    scan_month::VARCHAR AS latest_month,
    brand_name,
    count(DISTINCT receipt_id) AS receipts_scanned
FROM label_descriptions
JOIN dated_receipts USING (receipt_id)
WHERE scan_month = (SELECT max(scan_month) FROM dated_receipts)
GROUP BY ALL
ORDER BY receipts_scanned DESC, brand_name NULLS FIRST
LIMIT 5
