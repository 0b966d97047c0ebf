SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, count(*) AS n_ratings
FROM fact_rating GROUP BY 1, 2 ORDER BY 1, 2
