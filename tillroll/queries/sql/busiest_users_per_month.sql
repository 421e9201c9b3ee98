-- uses: monthly_user_ranks
SELECT * FROM monthly_user_ranks WHERE user_rank <= 3
