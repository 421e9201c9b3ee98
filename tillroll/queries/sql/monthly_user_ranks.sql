-- uses: dated_receipts
SELECT
    scan_month,
    user_id,
    count(*) AS receipt_count,
    dense_rank() OVER (PARTITION BY scan_month ORDER BY receipt_count DESC)::INTEGER AS user_rank
FROM dated_receipts
WHERE scan_month IS NOT NULL AND user_id IS NOT NULL
GROUP BY scan_month, user_id
