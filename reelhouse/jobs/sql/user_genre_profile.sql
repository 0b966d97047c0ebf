SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating FROM fact_rating GROUP BY 1, 2
