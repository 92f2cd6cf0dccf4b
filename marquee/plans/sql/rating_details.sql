-- Ten-column projection of the catalog.
SELECT title, type, rating, "cast", director, country, date_added, duration, listed_in, release_year
FROM titles
