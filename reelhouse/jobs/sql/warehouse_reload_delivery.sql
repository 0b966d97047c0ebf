, movie_first AS (SELECT movie_id, min(batch_no) AS b FROM movies GROUP BY movie_id)
, rating_start AS (SELECT batch_no, min(landed_at) AS first_landed FROM ratings GROUP BY batch_no)
, tag_start AS (SELECT batch_no, min(landed_at) AS first_landed FROM tags GROUP BY batch_no)
, r AS (SELECT c.*, c.landed_at > s.first_landed AS late FROM clean_ratings c JOIN rating_start s USING (batch_no))
, t AS (SELECT c.*, c.landed_at > s.first_landed AS late FROM clean_tags c JOIN tag_start s USING (batch_no))
-- Loads are numbered 2 x delivery, plus 1 for the second load.
, user_first AS (SELECT user_id, min(2 * batch_no + CAST(late AS INTEGER)) AS l FROM r GROUP BY user_id)
, day_first AS (SELECT date, min(2 * batch_no + CAST(late AS INTEGER)) AS l FROM r GROUP BY date)
, events AS (
    SELECT 'rating' AS fact, r.batch_no, CASE WHEN m.b <= r.batch_no THEN 2 * r.batch_no + CAST(late AS INTEGER) END AS l
    FROM r LEFT JOIN movie_first m ON r.movie_id = m.movie_id
    UNION ALL
    SELECT 'tag', t.batch_no, CASE WHEN m.b <= t.batch_no THEN greatest(2 * t.batch_no + CAST(late AS INTEGER), u.l, d.l) END
    FROM t LEFT JOIN movie_first m ON t.movie_id = m.movie_id
    JOIN user_first u ON t.user_id = u.user_id JOIN day_first d ON t.date = d.date)
, deliveries AS (SELECT DISTINCT batch_no FROM (SELECT batch_no FROM movies UNION ALL SELECT batch_no FROM ratings UNION ALL SELECT batch_no FROM tags))
SELECT f.fact, d.batch_no, count(*) FILTER (e.l <= 2 * d.batch_no) AS n_first, count(*) FILTER (e.l <= 2 * d.batch_no + 1) AS n_rows
FROM deliveries d CROSS JOIN (VALUES ('rating'), ('tag')) f(fact)
LEFT JOIN events e ON e.fact = f.fact AND e.batch_no = d.batch_no GROUP BY 1, 2
