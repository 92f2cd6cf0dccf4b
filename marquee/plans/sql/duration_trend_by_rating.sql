-- Per rating, slope on release year of yearly mean duration (rounded to 1 dp), per type.
WITH d AS (
  SELECT release_year, type, rating,
         round(avg(try_cast(split_part(duration, ' ', 1) AS INTEGER)::DECIMAL(38, 6)), 1) AS mean_duration
  FROM titles WHERE rating IS NOT NULL GROUP BY 1, 2, 3
), s AS (
  SELECT rating,
         regr_slope(CASE WHEN type = 'Movie' THEN mean_duration END, release_year) AS m,
         regr_slope(CASE WHEN type = 'TV Show' THEN mean_duration END, release_year) AS t
  FROM d GROUP BY rating
)
SELECT rating,
       CASE WHEN isnan(m) THEN NULL ELSE round(m::DECIMAL(38, 9), 2)::DOUBLE END AS movie_duration_trend,
       CASE WHEN isnan(t) THEN NULL ELSE round(t::DECIMAL(38, 9), 2)::DOUBLE END AS tv_show_duration_trend
FROM s
