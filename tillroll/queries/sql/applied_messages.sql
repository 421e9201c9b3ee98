-- The newest messages that are not older than the stored receipt.
-- uses: newest_messages, fct_receipts
SELECT m.*, if(r.receipt_id IS NULL, 'inserted', 'updated') AS outcome
FROM newest_messages m
LEFT JOIN fct_receipts r ON r.receipt_id = m.receipt_id
WHERE r.modify_date IS NULL OR m.modify_date >= r.modify_date
