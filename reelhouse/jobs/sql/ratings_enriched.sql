SELECT user_id, movie_id, title, genre, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, rating
FROM fact_rating
