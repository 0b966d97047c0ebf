SELECT src_line, movie_id, CAST(len(parts) AS INTEGER) AS n_genres, parts[1] AS first_genre,
       parts[len(parts)] AS last_genre
FROM (SELECT src_line, movie_id, string_split(genres, '|') AS parts FROM filled_movies)
