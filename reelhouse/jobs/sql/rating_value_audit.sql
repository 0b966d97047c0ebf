SELECT rating, count(*) AS n_rows, rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2) AS on_scale
FROM clean_ratings GROUP BY rating ORDER BY rating
