SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM fact_rating GROUP BY title HAVING count(*) > 50 AND avg(rating) < 3
ORDER BY n_ratings DESC, title
