SELECT user_id, movie_id, tag, ts, user_known, movie_known, day_known, true AS tag_known,
       user_known AND movie_known AND day_known AS kept
FROM tag_flags
