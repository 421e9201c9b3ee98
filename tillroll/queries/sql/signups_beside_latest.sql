-- uses: dim_users
SELECT user_id, created_date, max(created_date) OVER () AS latest_signup FROM dim_users
