-- uses: branded_lines
SELECT
    category,
    cpg_id,
    count(DISTINCT brand_name) AS brand_count,
    count(DISTINCT receipt_id) AS receipt_count,
    sum(final_price)::DECIMAL(20, 2) AS spend,
    spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY category), 0)::DOUBLE AS spend_share
FROM branded_lines
WHERE rewards_receipt_status = 'ACCEPTED'
GROUP BY category, cpg_id
