-- Per untrimmed director token, titles of largest weight; a NULL weight ranks first.
WITH d AS (
  SELECT unnest(string_split(nullif(director, ''), ',')) AS director, director AS other_director,
         title, "cast"
  FROM titles
), w AS (
  SELECT director, title,
         (len(string_split(nullif(other_director, ''), ',')) - 1)
           + len(string_split(nullif("cast", ''), ',')) AS weight
  FROM d
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY director ORDER BY weight DESC NULLS FIRST) AS rk FROM w
)
SELECT director, string_agg(title, ', ' ORDER BY title) AS titles
FROM ranked WHERE rk = 1 GROUP BY director
