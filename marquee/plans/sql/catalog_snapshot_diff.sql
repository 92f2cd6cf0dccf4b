-- Listings whose set of distinct rows differs before and after applying the feed.
WITH ev AS (SELECT DISTINCT ON (change_id) * FROM title_changes),
win AS (
  SELECT *, lower(trim(op, ' ')) AS nop,
         row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM ev
), w AS (SELECT * FROM win WHERE rn = 1),
base AS (SELECT DISTINCT show_id, type, title, director, "cast", country, date_added, release_year,
                rating, duration, listed_in, description FROM titles),
after AS (
  SELECT * FROM base WHERE show_id NOT IN (SELECT show_id FROM w)
  UNION ALL
  SELECT show_id, type, title, director, "cast", country, date_added, release_year,
         rating, duration, listed_in, description FROM w WHERE nop = 'upsert'
),
b AS (SELECT show_id, list_sort(list(row(type, title, director, "cast", country, date_added, release_year,
                rating, duration, listed_in, description)::VARCHAR)) AS rows FROM base GROUP BY show_id),
a AS (SELECT show_id, list_sort(list(row(type, title, director, "cast", country, date_added, release_year,
                rating, duration, listed_in, description)::VARCHAR)) AS rows FROM after GROUP BY show_id)
SELECT coalesce(a.show_id, b.show_id) AS show_id,
       CASE WHEN b.show_id IS NULL THEN 'added' WHEN a.show_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.show_id = b.show_id
WHERE a.show_id IS NULL OR b.show_id IS NULL OR a.rows <> b.rows
