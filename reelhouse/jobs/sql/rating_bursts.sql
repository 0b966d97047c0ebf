SELECT movie_id, first_day, last_day, n_ratings, expected, score
FROM (
    SELECT *, CASE WHEN n_ratings <= expected THEN 0
                   WHEN n_ratings = total THEN n_ratings * ln(n_ratings / expected)
                   ELSE n_ratings * ln(n_ratings / expected) + (total - n_ratings) * ln((total - n_ratings) / (total - expected)) END AS score
    FROM (
        SELECT a.movie_id, a.date AS first_day, b.date AS last_day, a.total, (b.until - a.until + a.n)::BIGINT AS n_ratings,
               a.total * (b.all_until - a.all_until + a.all_n) / (SELECT count(*) FROM fact_rating) AS expected
        FROM (SELECT *, sum(n) OVER (PARTITION BY movie_id) AS total, sum(n) OVER (PARTITION BY movie_id ORDER BY date) AS until
              FROM (SELECT movie_id, date, count(*) AS n FROM fact_rating GROUP BY ALL)
              JOIN (SELECT date, count(*) AS all_n, sum(count(*)) OVER (ORDER BY date) AS all_until FROM fact_rating GROUP BY date) USING (date)) a
        JOIN (SELECT movie_id, date, sum(n) OVER (PARTITION BY movie_id ORDER BY date) AS until, all_until
              FROM (SELECT movie_id, date, count(*) AS n FROM fact_rating GROUP BY ALL)
              JOIN (SELECT date, sum(count(*)) OVER (ORDER BY date) AS all_until FROM fact_rating GROUP BY date) USING (date)) b
          ON a.movie_id = b.movie_id AND a.date <= b.date
        WHERE a.total > 50))
WHERE score >= 20
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, first_day, last_day) = 1
