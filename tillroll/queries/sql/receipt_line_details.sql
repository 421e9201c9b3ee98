-- uses: branded_lines, dim_users
SELECT
    receipt_id, user_id, state, scan_month, rewards_receipt_status,
    barcode, brand_name, category, quantity_purchased, final_price
FROM branded_lines
JOIN dim_users USING (user_id)
