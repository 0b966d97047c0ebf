SELECT user_id, movie_id, rating, ts, count(*) AS n_rows, count(DISTINCT batch_no) AS n_deliveries
FROM clean_ratings GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
