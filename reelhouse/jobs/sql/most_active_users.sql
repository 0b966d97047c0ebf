SELECT user_id, count(*) AS n_ratings FROM fact_rating GROUP BY user_id
ORDER BY n_ratings DESC, user_id LIMIT 10
