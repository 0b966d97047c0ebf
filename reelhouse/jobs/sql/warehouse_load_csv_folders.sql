, movie_first AS (SELECT movie_id, min(batch_no) AS b FROM movies GROUP BY movie_id)
, user_first AS (SELECT user_id, min(batch_no) AS b FROM clean_ratings GROUP BY user_id)
, day_first AS (SELECT date, min(batch_no) AS b FROM clean_ratings GROUP BY date)
, deliveries AS (SELECT DISTINCT batch_no FROM (SELECT batch_no FROM ratings UNION ALL SELECT batch_no FROM tags))
-- A genre's row keeps the title of the delivery that first brought it, and of its first line there.
, members AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id, genre ORDER BY batch_no, src_line, position) AS rn FROM exploded)
    WHERE rn = 1)
, pointed_at AS (
    SELECT * FROM (
        SELECT d.batch_no AS as_of, m.movie_id, m.title, m.genre,
               row_number() OVER (PARTITION BY d.batch_no, m.movie_id ORDER BY m.batch_no DESC, m.src_line DESC, m.position DESC) AS rn
        FROM deliveries d JOIN members m ON m.batch_no <= d.batch_no)
    WHERE rn = 1)
SELECT 'rating' AS fact, r.user_id, r.movie_id, p.title, p.genre, r.date, r.rating, CAST(NULL AS VARCHAR) AS tag
FROM clean_ratings r JOIN pointed_at p ON p.movie_id = r.movie_id AND p.as_of = r.batch_no
UNION ALL
SELECT 'tag', t.user_id, t.movie_id, p.title, p.genre, t.date, NULL, t.tag
FROM clean_tags t JOIN pointed_at p ON p.movie_id = t.movie_id AND p.as_of = t.batch_no
JOIN user_first u ON t.user_id = u.user_id AND u.b <= t.batch_no JOIN day_first d ON t.date = d.date AND d.b <= t.batch_no
