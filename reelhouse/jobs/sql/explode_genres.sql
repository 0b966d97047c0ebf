SELECT src_line, movie_id, title, position, genre FROM exploded
