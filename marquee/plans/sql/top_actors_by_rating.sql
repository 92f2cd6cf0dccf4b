-- Most credited untrimmed cast tokens per non-NULL rating.
WITH a AS (
  SELECT rating, unnest(string_split(nullif("cast", ''), ',')) AS actor
  FROM titles WHERE rating IS NOT NULL
), counts AS (
  SELECT rating, actor, count(*) AS n FROM a GROUP BY 1, 2
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY rating ORDER BY n DESC) AS rk FROM counts
)
SELECT rating, string_agg(actor, ', ' ORDER BY actor) AS actors
FROM ranked WHERE rk = 1 GROUP BY rating
