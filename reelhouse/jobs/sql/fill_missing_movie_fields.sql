SELECT src_line, movie_id, title, genres FROM filled_movies
