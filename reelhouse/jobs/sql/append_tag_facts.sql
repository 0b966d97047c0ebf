SELECT user_id, movie_id, tag, date, 2 * count(*) AS n_rows FROM fact_tag GROUP BY 1, 2, 3, 4
