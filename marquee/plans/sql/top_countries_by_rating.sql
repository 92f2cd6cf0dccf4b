-- Per rating, untrimmed tokens of the most common whole country strings.
WITH counts AS (
  SELECT rating, country, count(*) AS n FROM titles GROUP BY rating, country
), tokens AS (
  SELECT rating, unnest(string_split(nullif(country, ''), ',')) AS token, n FROM counts
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY rating ORDER BY n DESC) AS rk FROM tokens
)
SELECT rating, string_agg(token, ', ' ORDER BY token) AS countries
FROM ranked WHERE rk = 1 GROUP BY rating
