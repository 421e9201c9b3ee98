-- uses: applied_messages, feed_items, typed_items
SELECT *, 'staged' AS origin FROM typed_items ANTI JOIN applied_messages USING (receipt_id)
UNION ALL
SELECT * EXCLUDE (message_id), 'feed' FROM feed_items SEMI JOIN applied_messages USING (message_id)
