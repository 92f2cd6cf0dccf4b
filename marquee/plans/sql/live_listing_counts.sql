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
), held AS (
  SELECT DISTINCT show_id, trim(g, ' ') AS genre, valid_from, valid_to
  FROM versions, unnest(string_split(listed_in, ',')) AS u(g) WHERE trim(g, ' ') <> ''
), moments AS (
  SELECT DISTINCT genre, valid_from AS moment FROM held
  UNION SELECT genre, valid_to FROM held WHERE valid_to IS NOT NULL
), counted AS (
  SELECT m.genre, m.moment, count(DISTINCT h.show_id) AS listings
  FROM moments m LEFT JOIN held h ON h.genre = m.genre
    AND (h.valid_from IS NULL OR h.valid_from <= m.moment)
    AND (h.valid_to IS NULL OR m.moment IS NULL OR h.valid_to > m.moment)
  GROUP BY ALL
), changed AS (
  SELECT * FROM counted
  QUALIFY listings IS DISTINCT FROM lag(listings) OVER (PARTITION BY genre ORDER BY moment NULLS FIRST)
)
SELECT genre, moment AS since, lead(moment) OVER (PARTITION BY genre ORDER BY moment NULLS FIRST) AS until, listings FROM changed
