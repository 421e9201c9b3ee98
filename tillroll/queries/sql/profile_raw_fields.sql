-- uses: raw_values
SELECT source, path, json_type, count(*) AS value_count, count(DISTINCT line_id) AS line_count
FROM raw_values
GROUP BY ALL
