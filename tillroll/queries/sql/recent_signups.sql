-- uses: dim_users
SELECT * FROM dim_users WHERE created_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
