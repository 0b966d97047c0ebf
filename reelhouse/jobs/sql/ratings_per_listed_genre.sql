SELECT d.genre, count(*) AS n_ratings, avg(f.rating) AS avg_rating
FROM fact_rating f JOIN dim_movie d ON f.movie_id = d.movie_id
GROUP BY d.genre ORDER BY n_ratings DESC, d.genre
