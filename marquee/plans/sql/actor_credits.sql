-- Per actor: credits by type and release-year span.
WITH r AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(nullif("cast", ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> ''))) AS actor, type, release_year
  FROM titles
)
SELECT actor, count(*)::BIGINT AS credits,
       count(*) FILTER (WHERE type = 'Movie')::BIGINT AS movies,
       count(*) FILTER (WHERE type = 'TV Show')::BIGINT AS tv_shows,
       min(release_year)::BIGINT AS first_year, max(release_year)::BIGINT AS last_year
FROM r GROUP BY actor
