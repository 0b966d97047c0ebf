SELECT user_id, movie_id, tag, ts, batch_no, landed_at FROM clean_tags
