SELECT date, count(*) AS n_ratings FROM fact_rating GROUP BY date ORDER BY date
