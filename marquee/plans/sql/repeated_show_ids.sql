-- Show ids with two or more distinct rows.
SELECT show_id, count(*)::BIGINT AS rows,
       count(DISTINCT (type, title, director, "cast", country, date_added, release_year,
                       rating, duration, listed_in, description))::BIGINT AS versions
FROM titles GROUP BY show_id
HAVING count(DISTINCT (type, title, director, "cast", country, date_added, release_year,
                       rating, duration, listed_in, description)) >= 2
