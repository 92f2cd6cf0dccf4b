WITH placed AS (
  SELECT type, release_year,
    CASE WHEN duration IS NULL AND regexp_full_match(rating, '[0-9]+ min|1 Season|[0-9]+ Seasons') THEN rating ELSE duration END AS running,
    CASE WHEN duration IS NULL AND regexp_full_match(rating, '[0-9]+ min|1 Season|[0-9]+ Seasons') THEN NULL ELSE rating END AS rating
  FROM titles
), measured AS (
  SELECT type, rating, (floor(release_year / 10) * 10)::BIGINT AS decade,
    CASE WHEN regexp_full_match(running, '[0-9]+ min') THEN try_cast(split_part(running, ' ', 1) AS BIGINT) END AS minutes,
    CASE WHEN regexp_full_match(running, '1 Season|[0-9]+ Seasons') THEN try_cast(split_part(running, ' ', 1) AS BIGINT) END AS seasons
  FROM placed
)
SELECT concat_ws(',', CASE WHEN grouping(type) = 0 THEN 'type' END, CASE WHEN grouping(rating) = 0 THEN 'rating' END,
    CASE WHEN grouping(decade) = 0 THEN 'decade' END) AS grouped_by,
  type, rating, decade, count(*) AS titles, avg(minutes) AS mean_minutes, avg(seasons) AS mean_seasons
FROM measured GROUP BY CUBE (type, rating, decade)
