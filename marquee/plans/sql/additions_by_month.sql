-- Rows added per year, month and type.
WITH d AS (
  SELECT type, coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                        try_strptime(trim(date_added, ' '), '%Y-%m-%d')) AS added
  FROM titles
)
SELECT year(added)::INTEGER AS year_added, month(added)::INTEGER AS month_added, type,
       count(*)::BIGINT AS titles
FROM d WHERE added IS NOT NULL GROUP BY 1, 2, 3
