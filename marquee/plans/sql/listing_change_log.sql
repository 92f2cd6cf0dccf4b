WITH events AS (
  SELECT *, lower(trim(op, ' ')) AS kind FROM title_changes
  QUALIFY row_number() OVER (PARTITION BY show_id, changed_at ORDER BY change_id DESC) = 1
), followed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at) AS valid_to FROM events
), versions AS (
  SELECT DISTINCT t.*, NULL::TIMESTAMPTZ AS valid_from, f.valid_to
  FROM titles t LEFT JOIN (SELECT show_id, min(changed_at) AS valid_to FROM title_changes GROUP BY 1) f USING (show_id)
  UNION ALL
  SELECT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description, changed_at, valid_to FROM followed WHERE kind <> 'delete'
), events_by_column AS (
  SELECT change_id, show_id, changed_at, kind AS op, u.column_name, CASE WHEN kind <> 'delete' THEN u.value END AS new_value
  FROM events, (SELECT unnest(['type', 'title', 'director', 'cast', 'country', 'date_added', 'release_year', 'rating', 'duration', 'listed_in', 'description']) AS column_name, unnest([type, title, director, "cast", country, date_added, release_year::VARCHAR, rating, duration, listed_in, description]) AS value) AS u
), versions_by_column AS (
  SELECT DISTINCT show_id, valid_to, u.column_name, u.value
  FROM versions, (SELECT unnest(['type', 'title', 'director', 'cast', 'country', 'date_added', 'release_year', 'rating', 'duration', 'listed_in', 'description']) AS column_name, unnest([type, title, director, "cast", country, date_added, release_year::VARCHAR, rating, duration, listed_in, description]) AS value) AS u
)
SELECT e.change_id, e.show_id, e.changed_at, e.op, e.column_name,
  coalesce(list_sort(list(v.value) FILTER (v.value IS NOT NULL)), []) AS old_values, e.new_value
FROM events_by_column e LEFT JOIN versions_by_column v
  ON v.show_id = e.show_id AND v.valid_to = e.changed_at AND v.column_name = e.column_name
GROUP BY ALL
HAVING NOT (count(*) = 1 AND max(v.value) IS NOT DISTINCT FROM e.new_value)
