-- Movies per ten-minute running-time bin.
SELECT (CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS INTEGER) // 10 * 10)::INTEGER AS bin_start,
       count(*)::BIGINT AS movies
FROM titles WHERE type = 'Movie' AND regexp_full_match(duration, '[0-9]+ min')
GROUP BY 1
