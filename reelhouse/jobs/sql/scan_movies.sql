SELECT movie_id, title, genres, batch_no, src_line FROM scanned_movies
