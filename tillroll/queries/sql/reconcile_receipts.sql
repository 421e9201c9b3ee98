-- uses: receipt_totals
SELECT
    receipt_id,
    line_count,
    purchased_item_count AS reported_count,
    actual_count,
    total_spent,
    line_total
FROM receipt_totals
WHERE purchased_item_count <> actual_count OR total_spent <> line_total
