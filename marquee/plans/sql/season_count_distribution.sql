-- TV shows per number of seasons.
SELECT CAST(split_part(duration, ' ', 1) AS INTEGER) AS seasons, count(*)::BIGINT AS shows
FROM titles
WHERE type = 'TV Show' AND (duration = '1 Season' OR regexp_full_match(duration, '[0-9]+ Seasons'))
GROUP BY 1
