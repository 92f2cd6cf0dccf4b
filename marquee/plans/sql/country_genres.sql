-- One row per title, trimmed country token and trimmed genre token; blank countries dropped.
WITH by_country AS (
  SELECT trim(unnest(string_split(nullif(country, ''), ',')), ' ') AS country,
         type, title, listed_in, release_year
  FROM titles
)
SELECT country, type, title, trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre,
       release_year
FROM by_country
WHERE country <> ''
ORDER BY country, genre
