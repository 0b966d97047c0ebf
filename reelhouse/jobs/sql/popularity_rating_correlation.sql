SELECT count(*) AS n_titles,
       CASE WHEN min(n_ratings) < max(n_ratings) AND min(avg_rating) < max(avg_rating)
            THEN corr(n_ratings, avg_rating) END AS correlation
FROM (SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM fact_rating GROUP BY title HAVING count(*) > 50)
