SELECT title, count(DISTINCT movie_id) AS n_movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM dim_movie GROUP BY title HAVING count(DISTINCT movie_id) >= 2
