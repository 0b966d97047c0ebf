SELECT user_id, movie_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, ts, batch_no, landed_at
FROM ratings
