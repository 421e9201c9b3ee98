-- uses: parsed_receipts
SELECT line_id, bonus_points_earned_reason AS reason
FROM parsed_receipts
WHERE source = 'receipt_export'
