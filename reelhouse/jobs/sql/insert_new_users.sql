SELECT CAST(row_number() OVER (ORDER BY inserted_in, user_id) AS BIGINT) AS user_key, user_id, inserted_in
FROM (SELECT user_id, CASE WHEN min(batch_no) <= 4 THEN 1 ELSE 2 END AS inserted_in
      FROM clean_ratings GROUP BY user_id)
