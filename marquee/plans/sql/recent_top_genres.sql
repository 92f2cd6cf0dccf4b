-- Most frequent genres per country and type among the latest six release years.
WITH by_country AS (
  SELECT trim(unnest(string_split(nullif(country, ''), ',')), ' ') AS country,
         type, title, listed_in, release_year
  FROM titles
), cg AS (
  SELECT country, type, trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre, release_year
  FROM by_country WHERE country <> ''
), counts AS (
  SELECT country, type, genre, count(*) AS n FROM cg
  WHERE release_year >= (SELECT max(release_year) - 5 FROM cg)
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY country, type ORDER BY n DESC) AS rk FROM counts
)
SELECT country,
       string_agg(CASE WHEN type = 'Movie' THEN genre END, ', '
                  ORDER BY CASE WHEN type = 'Movie' THEN genre END) AS movie,
       string_agg(CASE WHEN type = 'TV Show' THEN genre END, ', '
                  ORDER BY CASE WHEN type = 'TV Show' THEN genre END) AS tv_show
FROM ranked WHERE rk = 1 GROUP BY country
