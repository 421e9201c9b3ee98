-- uses: fct_receipts, invalid_receipts
WITH weeks AS (
    SELECT
        date_trunc('week', timezone('UTC', date_scanned))::DATE AS week_start,
        count(*) AS receipt_count,
        count(*) FILTER (
            receipt_id IN (
                SELECT receipt_id
                FROM invalid_receipts
                WHERE regexp_matches(rule, '_after_|mismatch')
            )
        ) AS failed_count
    FROM fct_receipts
    WHERE date_scanned IS NOT NULL
    GROUP BY 1
),
compared AS (
    SELECT *, sum(failed_count) OVER earlier AS failed, sum(receipt_count) OVER earlier AS receipts
    FROM weeks
    WINDOW earlier AS (
        ORDER BY week_start RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
)
SELECT
    week_start,
    receipt_count,
    failed_count,
    failed / receipts AS baseline_rate,
    (failed_count >= 5 AND failed_count * receipts > 2 * failed * receipt_count) IS TRUE AS alert
FROM compared
