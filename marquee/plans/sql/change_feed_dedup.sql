-- One row per change_id.
SELECT DISTINCT ON (change_id) change_id, show_id, op, changed_at, arrived_at, type, title, director, "cast",
       country, date_added, release_year, rating, duration, listed_in, description
FROM title_changes
