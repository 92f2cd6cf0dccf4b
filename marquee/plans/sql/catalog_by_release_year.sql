-- The whole catalog by ascending release year, NULL years last.
SELECT show_id, type, title, director, "cast", country, date_added, release_year,
       rating, duration, listed_in, description
FROM titles
ORDER BY release_year ASC NULLS LAST
