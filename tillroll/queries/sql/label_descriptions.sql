-- uses: ruled_items
SELECT receipt_id, barcode, description, rule_id, coalesce(label, description) AS brand_name
FROM ruled_items
LEFT JOIN keyword_rules USING (rule_id)
