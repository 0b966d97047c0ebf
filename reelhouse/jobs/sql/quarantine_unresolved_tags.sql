SELECT user_id, movie_id, tag, ts, batch_no, landed_at,
       list_filter([CASE WHEN NOT day_known THEN 'unknown_day' END,
                    CASE WHEN NOT movie_known THEN 'unknown_movie' END,
                    CASE WHEN NOT user_known THEN 'unknown_user' END], lambda x: x IS NOT NULL) AS reasons
FROM tag_flags WHERE NOT (user_known AND movie_known AND day_known)
