-- Most credited untrimmed director tokens per type and non-NULL rating.
WITH d AS (
  SELECT unnest(string_split(nullif(director, ''), ',')) AS director, rating, type
  FROM titles WHERE rating IS NOT NULL
), counts AS (
  SELECT type, rating, director, count(*) AS n FROM d GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY type, rating ORDER BY n DESC) AS rk FROM counts
)
SELECT rating,
       string_agg(CASE WHEN type = 'Movie' THEN director END, ', '
                  ORDER BY CASE WHEN type = 'Movie' THEN director END) AS movie,
       string_agg(CASE WHEN type = 'TV Show' THEN director END, ', '
                  ORDER BY CASE WHEN type = 'TV Show' THEN director END) AS tv_show
FROM ranked WHERE rk = 1 GROUP BY rating
