-- uses: dated_receipts
SELECT receipt_id, scan_month
FROM dated_receipts
QUALIFY scan_month >= max(scan_month) OVER () - INTERVAL 1 MONTH
