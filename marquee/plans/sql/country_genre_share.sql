-- Per country, genre tags and share of the country's tags.
WITH by_country AS (
  SELECT trim(unnest(string_split(nullif(country, ''), ',')), ' ') AS country, listed_in FROM titles
), cg AS (
  SELECT country, trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre
  FROM by_country WHERE country <> ''
), c AS (SELECT country, genre, count(*) AS tags FROM cg GROUP BY 1, 2)
SELECT country, genre, tags::BIGINT AS tags, tags / sum(tags) OVER (PARTITION BY country)::DOUBLE AS share
FROM c
