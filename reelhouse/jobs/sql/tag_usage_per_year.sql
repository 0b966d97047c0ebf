SELECT tag, CAST(year(date) AS INTEGER) AS year, count(*) AS n_uses FROM fact_tag GROUP BY 1, 2 ORDER BY 1, 2
