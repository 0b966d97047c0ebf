SELECT 'dim_movie' AS table_name, 0::BIGINT AS row_count
UNION ALL SELECT 'dim_user', 0
UNION ALL SELECT 'dim_tag', (SELECT count(DISTINCT tag) FROM clean_tags)
UNION ALL SELECT 'dim_date', 0
UNION ALL SELECT 'fact_rating', 0
UNION ALL SELECT 'fact_tag', 0
