-- uses: raw_values
SELECT
    line_id,
    path,
    json_type,
    if(json_type IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
    if(json_type = 'number', TRY_CAST(value AS DOUBLE), NULL) AS number_value,
    if(json_type = 'array', json_array_length(value)::INTEGER, NULL) AS array_length
FROM raw_values
WHERE source = 'receipt_export' AND NOT in_array
    AND (json_type <> 'object' OR json_keys(value) = [])
