SELECT CAST(row_number() OVER (ORDER BY tag) AS BIGINT) AS tag_key, tag FROM (SELECT DISTINCT tag FROM clean_tags)
