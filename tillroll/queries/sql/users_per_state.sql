-- uses: dim_users
SELECT
    state,
    count,
    (((20000000 * count + total) // (2 * total))::BIGINT * 0.00001) || '%' AS percentage
FROM (
    SELECT state, count(*) AS count, (SELECT count(*) FROM dim_users) AS total
    FROM dim_users
    GROUP BY state
)
