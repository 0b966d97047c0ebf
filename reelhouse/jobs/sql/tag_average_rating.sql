SELECT t.tag, avg(r.rating) AS avg_rating
FROM fact_tag t JOIN fact_rating r ON t.movie_key = r.movie_key
GROUP BY t.tag ORDER BY avg_rating DESC, t.tag
