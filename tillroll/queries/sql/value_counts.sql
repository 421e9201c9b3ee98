-- uses: staged_cells
SELECT table_name, column_name, cell AS value, count(*) AS count
FROM staged_cells
WHERE cell IS NOT NULL AND table_name || '.' || column_name IN (
    'stg_receipts.rewards_receipt_status', 'stg_receipts.user_id', 'stg_items.receipt_id',
    'stg_users.user_id', 'stg_brands.top_brand'
)
GROUP BY ALL
