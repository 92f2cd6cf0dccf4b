-- Per trimmed country, rows per rating and share of the country's rows.
WITH r AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(nullif(country, ''), ','),
           lambda t: trim(t, ' ')), lambda t: t <> ''))) AS country, rating
  FROM titles
), c AS (SELECT country, rating, count(*) AS titles FROM r GROUP BY 1, 2)
SELECT country, rating, titles::BIGINT AS titles,
       titles / sum(titles) OVER (PARTITION BY country)::DOUBLE AS share
FROM c
