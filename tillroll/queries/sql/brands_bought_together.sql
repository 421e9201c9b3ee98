-- uses: branded_lines
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY brand_name) AS receipts
    FROM (SELECT DISTINCT receipt_id, brand_name FROM branded_lines WHERE brand_name <> 'UNKNOWN')
)
SELECT
    a.brand_name AS brand_a,
    b.brand_name AS brand_b,
    count(*) AS receipt_count,
    count(*) * (SELECT count(DISTINCT receipt_id) FROM held) / (a.receipts * b.receipts) AS lift
FROM held a
JOIN held b ON a.receipt_id = b.receipt_id AND a.brand_name < b.brand_name
GROUP BY brand_a, brand_b, a.receipts, b.receipts
HAVING count(*) >= 3
