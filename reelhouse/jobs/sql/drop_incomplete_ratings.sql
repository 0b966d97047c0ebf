SELECT user_id, movie_id, rating, ts, batch_no, landed_at FROM clean_ratings
