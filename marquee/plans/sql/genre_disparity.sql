-- Largest minus smallest genre count.
SELECT (max(cnt) - min(cnt))::BIGINT AS disparity
FROM (
  SELECT trim(g, ' ') AS genre, count(*) AS cnt
  FROM (SELECT unnest(string_split(nullif(listed_in, ''), ',')) AS g FROM titles)
  GROUP BY 1
)
