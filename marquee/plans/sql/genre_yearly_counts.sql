-- Tags per trimmed genre and year added.
WITH tags AS (
  SELECT trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre,
         year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                       try_strptime(trim(date_added, ' '), '%Y-%m-%d')))::INTEGER AS year_added
  FROM titles
)
SELECT genre, year_added, count(*)::BIGINT AS genre_count FROM tags GROUP BY 1, 2
