SELECT movie_id, count(*) AS n_lines, count(DISTINCT title) AS n_titles,
       arg_min(title, src_line) AS kept_title, arg_max(title, src_line) AS latest_title
FROM filled_movies GROUP BY movie_id HAVING count(DISTINCT title) >= 2
