-- Population spread (undated bucket included) and slope of yearly additions per rating.
WITH r AS (
  SELECT rating,
         year(coalesce(try_strptime(trim(date_added, ' '), '%B %d, %Y'),
                       try_strptime(trim(date_added, ' '), '%Y-%m-%d'))) AS year_added
  FROM titles
), counts AS (
  SELECT rating, year_added, count(*) AS n FROM r GROUP BY 1, 2
), s AS (
  SELECT rating, stddev_pop(n) AS sd, regr_slope(n, year_added) AS slope FROM counts GROUP BY rating
)
SELECT rating,
       round(sd::DECIMAL(38, 9), 2)::DOUBLE AS release_variability,
       CASE WHEN isnan(slope) THEN NULL ELSE round(slope::DECIMAL(38, 9), 2)::DOUBLE END
         AS release_trend_slope
FROM s
ORDER BY release_variability DESC
