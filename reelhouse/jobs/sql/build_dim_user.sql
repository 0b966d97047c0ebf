SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS user_key, user_id FROM rating_users
