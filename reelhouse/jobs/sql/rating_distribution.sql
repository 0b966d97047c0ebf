SELECT rating, count(*) AS n_ratings FROM fact_rating GROUP BY rating ORDER BY rating
