-- uses: normalized_lines
SELECT
    description,
    normalized,
    count(*) AS line_count,
    nullif(count(normalized) OVER (PARTITION BY lower(normalized)), 0) AS spellings
FROM normalized_lines
WHERE description IS NOT NULL
GROUP BY description, normalized
