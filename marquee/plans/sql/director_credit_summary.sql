-- Per director: credits by type, release-year span and co-directed credits.
WITH p AS (
  SELECT list_distinct(list_filter(list_transform(string_split(nullif(director, ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> '')) AS ds, type, release_year
  FROM titles
), r AS (SELECT unnest(ds) AS director, len(ds) AS n, type, release_year FROM p)
SELECT director, count(*)::BIGINT AS credits,
       count(*) FILTER (WHERE type = 'Movie')::BIGINT AS movies,
       count(*) FILTER (WHERE type = 'TV Show')::BIGINT AS tv_shows,
       min(release_year)::BIGINT AS first_year, max(release_year)::BIGINT AS last_year,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS co_directed
FROM r GROUP BY director
