-- uses: dim_users, parsed_users
WITH states AS (
    SELECT * REPLACE (
        date_trunc('second', created_date + INTERVAL 500 MILLISECONDS) AS created_date,
        date_trunc('second', last_login + INTERVAL 500 MILLISECONDS) AS last_login
    )
    FROM parsed_users
    UNION ALL
    SELECT NULL, * FROM dim_users
)
SELECT DISTINCT ON (user_id)
    * EXCLUDE (line_id),
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN user_id IN (SELECT user_id FROM dim_users) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM states
ORDER BY user_id, last_login DESC NULLS LAST, line_id DESC NULLS LAST
