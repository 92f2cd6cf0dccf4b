-- Years between release and addition per type.
WITH d AS (
  SELECT type, year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                             try_strptime(trim(date_added, ' '), '%Y-%m-%d'))) - release_year AS lag
  FROM titles
)
SELECT type, count(*)::BIGINT AS titles, min(lag)::BIGINT AS min_lag, max(lag)::BIGINT AS max_lag,
       avg(lag)::DOUBLE AS avg_lag, quantile_cont(lag, 0.5)::DOUBLE AS median_lag
FROM d WHERE lag IS NOT NULL GROUP BY type
