SELECT title, count(*) AS n_ratings
FROM fact_rating GROUP BY title
ORDER BY n_ratings DESC, title LIMIT 10
