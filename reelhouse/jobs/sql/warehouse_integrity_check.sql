SELECT * FROM (VALUES
    ('primary_key', 'dim_movie', 0::BIGINT), ('primary_key', 'dim_user', 0), ('primary_key', 'dim_tag', 0),
    ('primary_key', 'dim_date', 0), ('primary_key', 'fact_rating', 0), ('primary_key', 'fact_tag', 0),
    ('natural_key', 'dim_movie', 0), ('natural_key', 'dim_user', 0), ('natural_key', 'dim_tag', 0),
    ('natural_key', 'dim_date', 0),
    ('foreign_key', 'fact_rating.date_key', 0), ('foreign_key', 'fact_rating.user_key', 0),
    ('foreign_key', 'fact_rating.movie_key', 0), ('foreign_key', 'fact_tag.user_key', 0),
    ('foreign_key', 'fact_tag.movie_key', 0), ('foreign_key', 'fact_tag.date_key', 0),
    ('foreign_key', 'fact_tag.tag_key', 0)
) AS t(check_name, subject, n_violations)
