-- uses: applied_messages
SELECT * EXCLUDE (message_id) FROM applied_messages
UNION ALL
SELECT *, 'kept' FROM fct_receipts ANTI JOIN applied_messages USING (receipt_id)
