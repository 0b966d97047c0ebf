SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM fact_rating GROUP BY movie_id
