SELECT DISTINCT movie_id, title, genre FROM exploded
