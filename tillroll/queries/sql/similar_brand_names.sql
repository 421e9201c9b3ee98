-- Every pair of names is compared, by cutting off what they have in common at both ends.
WITH names AS (
    SELECT name, replace(lower(name), ' ', '') AS form, count(*) AS entries
    FROM stg_brands
    WHERE name <> 'UNKNOWN'
    GROUP BY name
)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    (a.form <> b.form)::INTEGER AS distance,
    a.entries AS entries_a,
    b.entries AS entries_b
FROM names a
JOIN names b ON a.name < b.name AND abs(length(a.form) - length(b.form)) <= 1
WHERE a.form = b.form OR list_bool_or([
    left(a.form, i) = left(b.form, i)
        AND substr(a.form, i + 1 + (length(a.form) >= length(b.form))::INTEGER)
            = substr(b.form, i + 1 + (length(b.form) >= length(a.form))::INTEGER)
    FOR i IN range(greatest(length(a.form), length(b.form)))
])
