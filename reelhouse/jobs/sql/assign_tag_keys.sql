SELECT tag, CAST(100 + row_number() OVER (ORDER BY tag) AS BIGINT) AS tag_key
FROM (SELECT DISTINCT tag FROM clean_tags)
