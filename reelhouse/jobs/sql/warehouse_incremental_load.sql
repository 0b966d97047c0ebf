, movie_first AS (SELECT movie_id, min(batch_no) AS b FROM movies GROUP BY movie_id)
, user_first AS (SELECT user_id, min(batch_no) AS b FROM clean_ratings GROUP BY user_id)
, day_first AS (SELECT date, min(batch_no) AS b FROM clean_ratings GROUP BY date)
SELECT 'dim_movie' AS table_name, (SELECT count(*) FROM dim_movie) AS row_count
UNION ALL SELECT 'dim_user', (SELECT count(*) FROM rating_users)
UNION ALL SELECT 'dim_tag', (SELECT count(DISTINCT tag) FROM clean_tags)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM rating_days)
UNION ALL SELECT 'fact_rating', (
    SELECT count(*) FROM clean_ratings r JOIN movie_first m ON r.movie_id = m.movie_id
    WHERE m.b <= r.batch_no)
UNION ALL SELECT 'fact_tag', (
    SELECT count(*) FROM clean_tags t
    JOIN movie_first m ON t.movie_id = m.movie_id
    JOIN user_first u ON t.user_id = u.user_id
    JOIN day_first d ON t.date = d.date
    WHERE m.b <= t.batch_no AND u.b <= t.batch_no AND d.b <= t.batch_no)
