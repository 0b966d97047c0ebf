, events AS (SELECT user_id, ts, 1 AS r, 0 AS t FROM clean_ratings UNION ALL SELECT user_id, ts, 0, 1 FROM clean_tags)
, marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS begins FROM events)
, numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, CAST(sum(r) AS BIGINT) AS n_ratings, CAST(sum(t) AS BIGINT) AS n_tags
FROM numbered GROUP BY user_id, session
