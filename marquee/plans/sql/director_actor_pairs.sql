-- Rows crediting each (director, actor) pair.
WITH p AS (
  SELECT list_distinct(list_filter(list_transform(string_split(nullif(director, ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> '')) AS ds,
         list_distinct(list_filter(list_transform(string_split(nullif("cast", ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> '')) AS cs
  FROM titles
), d AS (SELECT unnest(ds) AS director, cs FROM p),
a AS (SELECT director, unnest(cs) AS actor FROM d)
SELECT director, actor, count(*)::BIGINT AS titles FROM a GROUP BY director, actor
