-- uses: dated_receipts
SELECT
    rewards_receipt_status,
    nullif(count(*) FILTER (age = 0), 0) AS current_count,
    nullif(count(*) FILTER (age = 1), 0) AS previous_count
FROM (SELECT *, date_diff('month', scan_month, max(scan_month) OVER ()) AS age FROM dated_receipts)
GROUP BY rewards_receipt_status
