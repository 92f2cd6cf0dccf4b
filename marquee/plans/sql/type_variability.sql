-- Root mean square of every (type count, any type's rounded mean) pair, per type.
WITH counts AS (
  SELECT release_year, type, count(*) AS n FROM titles GROUP BY 1, 2
), means AS (
  SELECT type, round(avg(n::DECIMAL(38, 6)), 2) AS mean_count FROM counts GROUP BY type
)
SELECT c.type,
       round(sqrt(avg(power(c.n - m.mean_count, 2)))::DECIMAL(38, 9), 2)::DOUBLE AS standard_deviation
FROM counts c, means m
GROUP BY c.type
