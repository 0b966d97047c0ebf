SELECT movie_id, movie_key, genre, title FROM rating_genre
