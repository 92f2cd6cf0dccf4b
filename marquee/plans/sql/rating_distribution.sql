-- Rows per rating and type and share of the type's rows.
WITH c AS (SELECT rating, type, count(*) AS titles FROM titles GROUP BY 1, 2)
SELECT rating, type, titles::BIGINT AS titles, titles / sum(titles) OVER (PARTITION BY type)::DOUBLE AS share
FROM c
