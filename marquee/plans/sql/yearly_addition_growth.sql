-- Additions per type and year against the calendar year before.
WITH d AS (
  SELECT type, year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                             try_strptime(trim(date_added, ' '), '%Y-%m-%d')))::INTEGER AS year_added
  FROM titles
), c AS (SELECT type, year_added, count(*) AS added FROM d WHERE year_added IS NOT NULL GROUP BY 1, 2)
SELECT c.type, c.year_added, c.added::BIGINT AS added, coalesce(p.added, 0)::BIGINT AS prior_added,
       CASE WHEN coalesce(p.added, 0) = 0 THEN NULL ELSE c.added / p.added::DOUBLE - 1 END AS growth
FROM c LEFT JOIN c p ON p.type = c.type AND p.year_added = c.year_added - 1
