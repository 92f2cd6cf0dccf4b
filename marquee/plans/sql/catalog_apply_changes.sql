-- Catalog with exact repeats removed, each changed listing replaced by its winning event.
WITH ev AS (
  SELECT DISTINCT ON (change_id) * FROM title_changes
), win AS (
  SELECT *, lower(trim(op, ' ')) AS nop,
         row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM ev
), w AS (SELECT * FROM win WHERE rn = 1),
base AS (SELECT DISTINCT show_id, type, title, director, "cast", country, date_added, release_year,
                rating, duration, listed_in, description FROM titles)
SELECT * FROM base WHERE show_id NOT IN (SELECT show_id FROM w)
UNION ALL
SELECT show_id, type, title, director, "cast", country, date_added, release_year,
       rating, duration, listed_in, description FROM w WHERE nop = 'upsert'
