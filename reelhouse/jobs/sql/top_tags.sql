SELECT tag, count(*) AS n_uses FROM fact_tag GROUP BY tag ORDER BY n_uses DESC, tag LIMIT 10
