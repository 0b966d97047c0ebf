SELECT genre, count(*) AS n_ratings FROM fact_rating GROUP BY genre ORDER BY n_ratings DESC, genre
