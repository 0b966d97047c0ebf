SELECT user_id, movie_id, CASE WHEN tag IN (SELECT token FROM missing_tokens) THEN NULL ELSE tag END AS tag,
       ts, batch_no, landed_at
FROM tags
