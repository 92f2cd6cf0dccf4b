-- Share of genre tags, rounded half up to hundredths of a percent, as a label.
WITH c AS (
  SELECT trim(g, ' ') AS genre, count(*) AS cnt
  FROM (SELECT unnest(string_split(nullif(listed_in, ''), ',')) AS g FROM titles)
  GROUP BY 1
), t AS (SELECT sum(cnt) AS total FROM c),
u AS (SELECT genre, (cnt * 20000 + total) // (2 * total) AS units FROM c, t)
SELECT genre, printf('%d.%02d%%', units // 100, units % 100) AS percent_of_total FROM u
