-- Slope of release counts on release year per type, rounded to 2 decimals.
WITH counts AS (
  SELECT release_year, type, count(*) AS n FROM titles GROUP BY 1, 2
), s AS (SELECT type, regr_slope(n, release_year) AS slope FROM counts GROUP BY type)
SELECT type,
       CASE WHEN isnan(slope) THEN NULL ELSE round(slope::DECIMAL(38, 9), 2)::DOUBLE END AS timely_trend
FROM s
