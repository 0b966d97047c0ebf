SELECT movie_key, movie_id, title, genre FROM dim_movie
