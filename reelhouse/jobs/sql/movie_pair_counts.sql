SELECT t.movie_id, t.n AS n_tag_events, r.n AS n_ratings, t.n * r.n AS n_pairs
FROM (SELECT movie_id, count(*) AS n FROM fact_tag GROUP BY movie_id) t
JOIN (SELECT movie_id, count(*) AS n FROM fact_rating GROUP BY movie_id) r ON t.movie_id = r.movie_id
