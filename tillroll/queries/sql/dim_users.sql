-- One row per user, with times at whole seconds.
SELECT DISTINCT * REPLACE (
    date_trunc('second', created_date + INTERVAL 500 MILLISECONDS) AS created_date,
    date_trunc('second', last_login + INTERVAL 500 MILLISECONDS) AS last_login
)
FROM stg_users
