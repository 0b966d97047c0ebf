, movie_first AS (SELECT movie_id, min(batch_no) AS b FROM movies GROUP BY movie_id)
, kept AS (
    SELECT r.date, r.batch_no FROM clean_ratings r JOIN movie_first m ON r.movie_id = m.movie_id
    WHERE m.b <= r.batch_no)
, deliveries AS (SELECT unnest(range(1, 9)) AS after_batch)
SELECT CAST(d.after_batch AS INTEGER) AS after_batch, CAST(year(k.date) AS INTEGER) AS year,
       count(*) AS n_ratings
FROM kept k JOIN deliveries d ON k.batch_no <= d.after_batch
GROUP BY 1, 2 ORDER BY 1, 2
