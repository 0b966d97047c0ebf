, movie_first AS (SELECT movie_id, min(batch_no) AS b FROM movies GROUP BY movie_id)
, user_first AS (SELECT user_id, min(batch_no) AS b FROM clean_ratings GROUP BY user_id)
, day_first AS (SELECT date, min(batch_no) AS b FROM clean_ratings GROUP BY date)
, events AS (
    SELECT 'ratings' AS source, r.batch_no, greatest(r.batch_no, m.b) + 0 * m.b AS stored_in
    FROM clean_ratings r LEFT JOIN movie_first m ON r.movie_id = m.movie_id
    UNION ALL
    SELECT 'tags', t.batch_no, greatest(t.batch_no, m.b, u.b, d.b) + 0 * (m.b + u.b + d.b)
    FROM clean_tags t LEFT JOIN movie_first m ON t.movie_id = m.movie_id
    LEFT JOIN user_first u ON t.user_id = u.user_id LEFT JOIN day_first d ON t.date = d.date)
SELECT source, batch_no, CAST(stored_in AS INTEGER) AS stored_in, count(*) AS n_rows
FROM events GROUP BY 1, 2, 3
