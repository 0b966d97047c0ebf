SELECT 'ratings' AS source, 'missing_value' AS reason, (SELECT count(*) FROM ratings) - (SELECT count(*) FROM clean_ratings) AS n_rows
UNION ALL SELECT 'ratings', 'unknown_movie', (SELECT count(*) FROM clean_ratings WHERE movie_id NOT IN (SELECT movie_id FROM catalogue_ids))
UNION ALL SELECT 'ratings', 'kept', (SELECT count(*) FROM fact_rating)
UNION ALL SELECT 'tags', 'missing_value', (SELECT count(*) FROM tags) - (SELECT count(*) FROM clean_tags)
UNION ALL SELECT 'tags', 'unknown_user', (SELECT count(*) FROM tag_flags WHERE NOT user_known)
UNION ALL SELECT 'tags', 'unknown_movie', (SELECT count(*) FROM tag_flags WHERE NOT movie_known)
UNION ALL SELECT 'tags', 'unknown_day', (SELECT count(*) FROM tag_flags WHERE NOT day_known)
UNION ALL SELECT 'tags', 'kept', (SELECT count(*) FROM fact_tag)
