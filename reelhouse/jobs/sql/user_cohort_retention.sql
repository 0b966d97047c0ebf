, first_years AS (
    SELECT user_id, min(year(date)) AS first_year FROM fact_rating GROUP BY user_id
),
group_sizes AS (SELECT first_year, count(*) AS members FROM first_years GROUP BY first_year)
SELECT CAST(first_year AS INTEGER) AS first_year, CAST(year(f.date) AS INTEGER) AS year,
       count(DISTINCT f.user_id) AS n_users, count(*) AS n_ratings,
       count(DISTINCT f.user_id) / any_value(members) AS share
FROM fact_rating f JOIN first_years USING (user_id) JOIN group_sizes USING (first_year)
GROUP BY ALL ORDER BY 1, 2
