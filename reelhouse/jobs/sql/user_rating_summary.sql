SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) > 50 AND avg(rating) < 3.0 AS flagged
FROM fact_rating GROUP BY user_id
