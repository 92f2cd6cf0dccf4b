-- Root mean square of every (genre count, any genre's rounded mean) pair, per genre.
WITH tags AS (
  SELECT trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre,
         year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                       try_strptime(trim(date_added, ' '), '%Y-%m-%d'))) AS year_added
  FROM titles
), counts AS (
  SELECT genre, year_added, count(*) AS genre_count FROM tags GROUP BY 1, 2
), means AS (
  SELECT genre, round(avg(genre_count::DECIMAL(38, 6)), 2) AS mean_count
  FROM counts WHERE year_added IS NOT NULL GROUP BY genre
)
SELECT c.genre,
       round(sqrt(avg(power(c.genre_count - m.mean_count, 2)))::DECIMAL(38, 9), 2)::DOUBLE
         AS standard_deviation
FROM counts c, means m
GROUP BY c.genre
ORDER BY standard_deviation DESC
