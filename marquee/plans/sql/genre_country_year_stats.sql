-- Release-year statistics per country, genre and type.
WITH by_country AS (
  SELECT trim(unnest(string_split(nullif(country, ''), ',')), ' ') AS country,
         type, listed_in, release_year
  FROM titles
), cg AS (
  SELECT country, type, trim(unnest(string_split(nullif(listed_in, ''), ',')), ' ') AS genre, release_year
  FROM by_country WHERE country <> ''
)
SELECT country, genre, type,
       min(release_year)::BIGINT AS first_year, max(release_year)::BIGINT AS last_year,
       count(DISTINCT release_year)::BIGINT AS total_years, count(release_year)::BIGINT AS total_releases,
       quantile_cont(release_year, 0.25)::DOUBLE AS q1, quantile_cont(release_year, 0.75)::DOUBLE AS q3,
       (max(release_year) - min(release_year))::BIGINT AS year_range,
       (quantile_cont(release_year, 0.75) - quantile_cont(release_year, 0.25))::DOUBLE AS iqr,
       ((max(release_year) - min(release_year))
         + (quantile_cont(release_year, 0.75) - quantile_cont(release_year, 0.25)))::DOUBLE AS score
FROM cg GROUP BY 1, 2, 3
