-- Pairs of distinct actors credited together on two or more rows.
WITH s AS (
  SELECT row_number() OVER () AS rid,
         unnest(list_distinct(list_filter(list_transform(string_split(nullif("cast", ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> ''))) AS actor
  FROM titles
)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*)::BIGINT AS titles
FROM s a JOIN s b ON a.rid = b.rid AND a.actor < b.actor
GROUP BY 1, 2 HAVING count(*) >= 2
