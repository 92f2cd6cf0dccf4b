-- Least-squares line of yearly tag counts per genre and its value the year after the latest addition.
WITH tags AS (
  SELECT trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre,
         year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                       try_strptime(trim(date_added, ' '), '%Y-%m-%d'))) AS year_added
  FROM titles
), c AS (
  SELECT genre, year_added AS x, count(*) AS y FROM tags WHERE year_added IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT genre, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n
  FROM c GROUP BY genre
), latest AS (
  SELECT max(year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                           try_strptime(trim(date_added, ' '), '%Y-%m-%d')))) AS y FROM titles
)
SELECT genre, slope, intercept, intercept + slope * (latest.y + 1) AS forecast
FROM f, latest WHERE n >= 2
