-- Rows listing each trimmed country at least once, by type.
WITH r AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(nullif(country, ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> ''))) AS country, type
  FROM titles
)
SELECT country, count(*)::BIGINT AS titles,
       count(*) FILTER (WHERE type = 'Movie')::BIGINT AS movies,
       count(*) FILTER (WHERE type = 'TV Show')::BIGINT AS tv_shows
FROM r GROUP BY country
