-- Warehouse semantics over the raw tables movies, ratings and tags, as
-- common table expressions that each query's SELECT builds on.
WITH
missing_tokens(token) AS (
    VALUES (''), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('#NA'), ('#N/A'), ('#N/A N/A'),
           ('NULL'), ('null'), ('None'), ('NaN'), ('nan'), ('-NaN'), ('-nan'),
           ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')
),
scanned_movies AS (
    SELECT movie_id,
           CASE WHEN title IN (SELECT token FROM missing_tokens) THEN NULL ELSE title END AS title,
           CASE WHEN genres IN (SELECT token FROM missing_tokens) THEN NULL ELSE genres END AS genres,
           batch_no, src_line
    FROM movies
),
filled_movies AS (
    SELECT movie_id, coalesce(title, 'Desconhecido') AS title,
           coalesce(genres, 'Desconhecido') AS genres, batch_no, src_line
    FROM scanned_movies
),
exploded AS (
    SELECT src_line, movie_id, title, batch_no, CAST(position AS INTEGER) AS position,
           parts[position + 1] AS genre
    FROM (
        SELECT src_line, movie_id, title, batch_no, string_split(genres, '|') AS parts,
               unnest(range(len(string_split(genres, '|')))) AS position
        FROM filled_movies
    )
),
movie_members AS (
    SELECT movie_id, genre, title, src_line AS first_src_line, position AS first_position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id, genre ORDER BY src_line, position) AS rn
        FROM exploded
    )
    WHERE rn = 1
),
dim_movie AS (
    SELECT CAST(row_number() OVER (ORDER BY movie_id, first_src_line, first_position) AS BIGINT) AS movie_key,
           movie_id, title, genre
    FROM movie_members
),
rating_genre AS (
    SELECT movie_id, movie_key, genre, title
    FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY movie_key DESC) AS rn FROM dim_movie)
    WHERE rn = 1
),
clean_ratings AS (
    SELECT user_id, movie_id, rating, ts, batch_no, landed_at,
           CAST(make_timestamp(ts * 1000000) AS DATE) AS date
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating IS NOT NULL AND NOT isnan(rating)
),
clean_tags AS (
    SELECT user_id, movie_id, tag, ts, batch_no, landed_at,
           CAST(make_timestamp(ts * 1000000) AS DATE) AS date
    FROM tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND tag IS NOT NULL AND tag NOT IN (SELECT token FROM missing_tokens)
),
rating_users AS (SELECT DISTINCT user_id FROM clean_ratings),
rating_days AS (SELECT DISTINCT date FROM clean_ratings),
catalogue_ids AS (SELECT DISTINCT movie_id FROM movies),
fact_rating AS (
    SELECT r.user_id, r.movie_id, r.rating, r.ts, r.date, g.movie_key, g.genre, g.title
    FROM clean_ratings r JOIN rating_genre g ON r.movie_id = g.movie_id
),
tag_flags AS (
    SELECT t.*,
           t.user_id IN (SELECT user_id FROM rating_users) AS user_known,
           t.movie_id IN (SELECT movie_id FROM catalogue_ids) AS movie_known,
           t.date IN (SELECT date FROM rating_days) AS day_known
    FROM clean_tags t
),
fact_tag AS (
    SELECT t.user_id, t.movie_id, t.tag, t.ts, t.date, g.movie_key, g.genre, g.title
    FROM tag_flags t JOIN rating_genre g ON t.movie_id = g.movie_id
    WHERE t.user_known AND t.day_known
)
