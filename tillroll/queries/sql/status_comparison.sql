-- The mean is rounded in whole cents, because DuckDB divides decimals in floating point.
-- uses: fct_receipts
SELECT
    rewards_receipt_status,
    total_items_purchased,
    '$' || ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01) AS avg_spend
FROM (
    SELECT
        rewards_receipt_status,
        sum(purchased_item_count)::BIGINT AS total_items_purchased,
        (sum(total_spent) * 100)::HUGEINT AS cents,
        nullif(count(total_spent), 0) AS n
    FROM fct_receipts
    GROUP BY ALL
)
WHERE rewards_receipt_status IN ('ACCEPTED', 'REJECTED')
