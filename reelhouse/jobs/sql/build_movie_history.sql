, delivered AS (
    SELECT DISTINCT movie_id, batch_no, title, genres FROM filled_movies m
    WHERE src_line = (SELECT max(src_line) FROM filled_movies o
                      WHERE o.movie_id = m.movie_id AND o.batch_no = m.batch_no)
),
versions AS (
    SELECT *, row_number() OVER w AS version, lead(batch_no) OVER w - 1 AS to_batch
    FROM (SELECT *, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
          FROM delivered WINDOW w AS (PARTITION BY movie_id ORDER BY batch_no))
    WHERE old_title IS NULL OR old_title <> title OR old_genres <> genres
    WINDOW w AS (PARTITION BY movie_id ORDER BY batch_no)
)
SELECT movie_id, CAST(version AS INTEGER) AS version, title, genres, batch_no AS from_batch, to_batch,
       (SELECT count(*) FROM clean_ratings r WHERE r.movie_id = v.movie_id
        AND r.batch_no >= v.batch_no AND r.batch_no <= coalesce(v.to_batch, 2147483647)) AS n_ratings
FROM versions v
