-- Rows per type and fraction of all rows.
SELECT type, count(*)::BIGINT AS titles, count(*) / (SELECT count(*) FROM titles)::DOUBLE AS share
FROM titles GROUP BY type
