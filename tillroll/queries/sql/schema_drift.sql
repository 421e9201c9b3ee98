-- uses: raw_values, parsed_receipts
WITH dated AS (
    SELECT source, line_id, date_trunc('month', timezone('UTC', date_scanned))::DATE AS month
    FROM parsed_receipts
    WHERE source = 'receipt_export'
),
months AS (SELECT month, count(*) AS lines FROM dated GROUP BY ALL),
fields AS (
    SELECT month, path AS field, json_type, count(*) AS lines
    FROM dated
    JOIN raw_values USING (source, line_id)
    WHERE depth = 1
    GROUP BY ALL
)
SELECT
    now.month AS scan_month,
    field,
    json_type,
    coalesce(max(f.lines) FILTER (f.month = now.month), 0) AS field_lines,
    now.lines AS month_lines,
    coalesce(max(f.lines) FILTER (f.month = past.month), 0) AS previous_field_lines,
    past.lines AS previous_month_lines
FROM months now
JOIN months past ON past.month + INTERVAL 1 MONTH = now.month
JOIN fields f ON f.month IN (now.month, past.month)
GROUP BY now.month, field, json_type, now.lines, past.lines
HAVING 5 * abs(field_lines * past.lines - previous_field_lines * now.lines)
    >= now.lines * past.lines
