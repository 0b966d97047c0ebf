, latest AS (
    SELECT user_id, movie_id, ts, max(rating) AS rating FROM clean_ratings GROUP BY user_id, movie_id, ts
)
SELECT t.user_id, t.movie_id, t.tag, t.ts, r.rating AS own_rating
FROM clean_tags t ASOF LEFT JOIN latest r
  ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND t.ts >= r.ts
