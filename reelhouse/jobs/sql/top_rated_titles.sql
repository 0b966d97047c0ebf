SELECT title, avg(rating) AS avg_rating
FROM fact_rating GROUP BY title HAVING count(*) > 50
ORDER BY avg_rating DESC, title LIMIT 10
