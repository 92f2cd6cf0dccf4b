-- Per type, unrounded least-squares slopes of additions per year for the two release eras.
WITH r AS (
  SELECT type, CASE WHEN release_year < 2000 THEN '90s' ELSE '2000s' END AS era,
         year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                       try_strptime(trim(date_added, ' '), '%Y-%m-%d'))) AS year_added
  FROM titles
), c AS (
  SELECT type, era, year_added::HUGEINT AS x, count(*)::HUGEINT AS y
  FROM r WHERE year_added IS NOT NULL GROUP BY 1, 2, 3
), s AS (
  SELECT type, era, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
  FROM c GROUP BY 1, 2
), f AS (
  SELECT type, era,
         CASE WHEN n * sxx - sx * sx <> 0
              THEN (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE END AS slope
  FROM s
)
SELECT t.type,
       max(CASE WHEN f.era = '2000s' THEN f.slope END) AS slope_2000s,
       max(CASE WHEN f.era = '90s' THEN f.slope END) AS slope_90s
FROM (SELECT DISTINCT type FROM c) t LEFT JOIN f ON f.type = t.type
GROUP BY t.type
