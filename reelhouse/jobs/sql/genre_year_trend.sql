SELECT genre, CAST(year(date) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM fact_rating GROUP BY 1, 2 ORDER BY 1, 2
