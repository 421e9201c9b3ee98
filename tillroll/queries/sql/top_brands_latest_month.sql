-- uses: branded_lines
SELECT brand_name, count(*) AS receipts_scanned
FROM branded_lines
WHERE scan_month = (SELECT max(scan_month) FROM dated_receipts)
GROUP BY ALL
ORDER BY receipts_scanned DESC, brand_name
LIMIT 5
