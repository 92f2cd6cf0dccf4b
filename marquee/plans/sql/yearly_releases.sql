-- Rows per release year and type.
SELECT release_year, type, count(*)::BIGINT AS numbers_released
FROM titles
GROUP BY release_year, type
ORDER BY release_year ASC NULLS LAST
