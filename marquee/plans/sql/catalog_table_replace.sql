-- The stored catalog equals the input rows.
SELECT show_id, type, title, director, "cast", country, date_added, release_year,
       rating, duration, listed_in, description
FROM titles
