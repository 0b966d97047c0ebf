SELECT genre, rating, count(*) AS n_ratings FROM fact_rating GROUP BY 1, 2 ORDER BY 1, 2
