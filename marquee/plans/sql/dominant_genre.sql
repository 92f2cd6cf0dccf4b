-- The most frequent trimmed genre; ties to the smallest name.
SELECT trim(g, ' ') AS genre, count(*)::BIGINT AS cnt
FROM (SELECT unnest(string_split(nullif(listed_in, ''), ',')) AS g FROM titles)
GROUP BY 1
ORDER BY cnt DESC, genre ASC
LIMIT 1
