-- Rows added per type and year with the running total.
WITH d AS (
  SELECT type, year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                             try_strptime(trim(date_added, ' '), '%Y-%m-%d')))::INTEGER AS year_added
  FROM titles
), c AS (SELECT type, year_added, count(*) AS added FROM d WHERE year_added IS NOT NULL GROUP BY 1, 2)
SELECT type, year_added, added::BIGINT AS added,
       (sum(added) OVER (PARTITION BY type ORDER BY year_added))::BIGINT AS cumulative
FROM c
