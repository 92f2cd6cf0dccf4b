-- Per country, genres with the widest release-year spread (range + IQR), by type.
WITH by_country AS (
  SELECT trim(unnest(string_split(nullif(country, ''), ',')), ' ') AS country,
         type, title, listed_in, release_year
  FROM titles
), cg AS (
  SELECT country, type, trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre, release_year
  FROM by_country WHERE country <> ''
), stats AS (
  SELECT country, genre, type,
         (max(release_year) - min(release_year))
           + (quantile_cont(release_year, 0.75) - quantile_cont(release_year, 0.25)) AS score
  FROM cg GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY country ORDER BY score DESC NULLS FIRST) AS rk FROM stats
)
SELECT country,
       string_agg(CASE WHEN type = 'Movie' THEN genre END, ', '
                  ORDER BY CASE WHEN type = 'Movie' THEN genre END) AS movie,
       string_agg(CASE WHEN type = 'TV Show' THEN genre END, ', '
                  ORDER BY CASE WHEN type = 'TV Show' THEN genre END) AS tv_show
FROM ranked WHERE rk = 1 GROUP BY country
ORDER BY country
