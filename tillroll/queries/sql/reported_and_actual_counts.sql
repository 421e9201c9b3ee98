-- uses: receipt_totals
SELECT receipt_id, purchased_item_count, actual_count FROM receipt_totals
