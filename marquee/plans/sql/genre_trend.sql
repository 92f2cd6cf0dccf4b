-- Slope of yearly tag counts on year added per genre, rounded to 2 decimals.
WITH tags AS (
  SELECT trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre,
         year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                       try_strptime(trim(date_added, ' '), '%Y-%m-%d'))) AS year_added
  FROM titles
), counts AS (
  SELECT genre, year_added, count(*) AS genre_count FROM tags
  WHERE year_added IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT genre, regr_slope(genre_count, year_added) AS slope FROM counts GROUP BY genre
)
SELECT genre,
       CASE WHEN isnan(slope) THEN NULL ELSE round(slope::DECIMAL(38, 9), 2)::DOUBLE END AS slope
FROM s
ORDER BY slope DESC NULLS FIRST
