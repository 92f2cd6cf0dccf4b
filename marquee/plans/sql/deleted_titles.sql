-- Listings whose winning event is a delete.
WITH win AS (
  SELECT show_id, changed_at, lower(trim(op, ' ')) AS nop,
         row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT ON (change_id) * FROM title_changes)
)
SELECT show_id, changed_at AS deleted_at, show_id IN (SELECT show_id FROM titles) AS was_listed
FROM win WHERE rn = 1 AND nop = 'delete'
