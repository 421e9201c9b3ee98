-- uses: branded_lines
SELECT scan_month::VARCHAR AS latest_month, brand_name, count(*) AS receipts_scanned
FROM branded_lines
WHERE scan_month = (SELECT max(scan_month) FROM branded_lines)
GROUP BY ALL
ORDER BY receipts_scanned DESC, brand_name
LIMIT 5
