-- uses: fct_receipts
SELECT
    rewards_receipt_status,
    count,
    (((20000000 * count + total) // (2 * total))::BIGINT * 0.00001) || '%' AS percentage
FROM (
    SELECT rewards_receipt_status, count(*) AS count, (SELECT count(*) FROM fct_receipts) AS total
    FROM fct_receipts
    GROUP BY rewards_receipt_status
)
