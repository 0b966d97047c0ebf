SELECT genre, avg(rating) AS avg_rating FROM fact_rating GROUP BY genre ORDER BY avg_rating DESC, genre
