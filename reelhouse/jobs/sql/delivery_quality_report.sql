, first_seen AS (
    SELECT user_id, movie_id, rating, ts, min(batch_no) AS first_batch FROM clean_ratings GROUP BY 1, 2, 3, 4)
, catalogued AS (SELECT movie_id, min(batch_no) AS movie_batch FROM movies GROUP BY 1)
, newest AS (SELECT batch_no, max(ts) AS newest FROM clean_ratings GROUP BY 1)
, cutoffs AS (
    SELECT batch_no, max(newest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cutoff
    FROM newest)
, flagged AS (
    SELECT r.batch_no, r.ts, f.first_batch, m.movie_batch, k.cutoff,
           r.user_id IS NOT NULL AND r.movie_id IS NOT NULL AND r.ts IS NOT NULL
           AND r.rating IS NOT NULL AND NOT isnan(r.rating) AS clean
    FROM ratings r
    LEFT JOIN first_seen f
      ON r.user_id = f.user_id AND r.movie_id = f.movie_id AND r.rating = f.rating AND r.ts = f.ts
    LEFT JOIN catalogued m ON r.movie_id = m.movie_id
    LEFT JOIN cutoffs k ON r.batch_no = k.batch_no
)
SELECT batch_no, count(*) AS n_rows,
       count(*) FILTER (WHERE clean) AS n_clean,
       count(*) FILTER (WHERE clean AND (movie_batch IS NULL OR movie_batch > batch_no)) AS n_unknown_movie,
       count(*) FILTER (WHERE clean AND first_batch < batch_no) AS n_repeated,
       count(*) FILTER (WHERE clean AND ts < cutoff) AS n_late
FROM flagged GROUP BY batch_no ORDER BY batch_no
