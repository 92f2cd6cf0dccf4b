-- Rows whose distinct trimmed genre set holds both genres of a pair.
WITH s AS (
  SELECT row_number() OVER () AS rid,
         unnest(list_distinct(list_filter(list_transform(string_split(nullif(listed_in, ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> ''))) AS genre
  FROM titles
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*)::BIGINT AS titles
FROM s a JOIN s b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY 1, 2
