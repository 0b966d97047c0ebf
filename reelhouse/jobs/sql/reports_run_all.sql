, titles AS (SELECT title, count(*) AS n, avg(rating) AS a FROM fact_rating GROUP BY title)
SELECT 'top_rated_titles' AS report_name, least(10, (SELECT count(*) FROM titles WHERE n > 50)) AS row_count
UNION ALL SELECT 'most_rated_titles', least(10, (SELECT count(*) FROM titles))
UNION ALL SELECT 'genre_popularity', (SELECT count(DISTINCT genre) FROM fact_rating)
UNION ALL SELECT 'genre_average_rating', (SELECT count(DISTINCT genre) FROM fact_rating)
UNION ALL SELECT 'ratings_per_year', (SELECT count(DISTINCT year(date)) FROM fact_rating)
UNION ALL SELECT 'busiest_years', (SELECT count(DISTINCT year(date)) FROM fact_rating)
UNION ALL SELECT 'popularity_vs_rating', (SELECT count(*) FROM titles WHERE n > 50)
UNION ALL SELECT 'popular_low_rated', (SELECT count(*) FROM titles WHERE n > 50 AND a < 3)
UNION ALL SELECT 'most_active_users', least(10, (SELECT count(DISTINCT user_id) FROM fact_rating))
UNION ALL SELECT 'rating_distribution', (SELECT count(DISTINCT rating) FROM fact_rating)
UNION ALL SELECT 'top_tags', least(10, (SELECT count(DISTINCT tag) FROM fact_tag))
UNION ALL SELECT 'tag_average_rating', (
    SELECT count(DISTINCT tag) FROM fact_tag WHERE movie_key IN (SELECT movie_key FROM fact_rating))
