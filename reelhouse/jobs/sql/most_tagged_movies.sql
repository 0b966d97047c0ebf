SELECT movie_id, min(title) AS title, count(*) AS n_tag_events, count(DISTINCT tag) AS n_distinct_tags
FROM fact_tag GROUP BY movie_id ORDER BY n_tag_events DESC, movie_id LIMIT 10
