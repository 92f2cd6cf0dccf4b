WITH events AS (
  SELECT show_id, changed_at, lower(trim(op, ' ')) <> 'delete' AS listed FROM title_changes
  QUALIFY row_number() OVER (PARTITION BY show_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
  SELECT show_id, changed_at AS valid_from, valid_to
  FROM (SELECT *, lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at) AS valid_to FROM events)
  WHERE listed
  UNION ALL
  SELECT DISTINCT t.show_id, NULL::TIMESTAMPTZ, e.first_change
  FROM titles t JOIN (SELECT show_id, min(changed_at) AS first_change FROM events GROUP BY 1) e USING (show_id)
), followed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY show_id ORDER BY valid_from NULLS FIRST) AS restored_at FROM versions
)
SELECT show_id, valid_to AS deleted_at, restored_at, restored_at <= valid_to + INTERVAL 24 HOURS AS within_day
FROM followed WHERE restored_at > valid_to
