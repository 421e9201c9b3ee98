-- uses: raw_line_positions
SELECT *, receipt_id || ':' || line_id || ':' || position AS item_id FROM raw_line_positions
