-- Per export file: deliveries, data records, accepted and rejected counts, header check.
WITH latest AS (
  SELECT file_name, max(received_at) AS received_at FROM export_records GROUP BY file_name
), recs AS (
  SELECT r.* FROM export_records r JOIN latest l USING (file_name, received_at) WHERE r.record_no > 0
), p AS (
  SELECT *,
         regexp_full_match(record, '(?s)(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*') AS parses,
         list_transform(regexp_extract_all(',' || record, '(?s),("(?:[^"]|"")*"|[^",][^,]*|)', 1),
           lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS raw
  FROM recs
), v AS (
  SELECT *, list_transform(raw, lambda f: CASE WHEN f = '' OR f IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE f END) AS fields
  FROM p
), r AS (
  SELECT *,
         CASE WHEN NOT parses THEN 'unparseable'
              WHEN len(fields) <> 12 THEN 'field_count'
              WHEN fields[8] IS NOT NULL AND NOT (regexp_full_match(fields[8], '[+-]?[0-9]+')
                   AND try_cast(fields[8] AS BIGINT) IS NOT NULL) THEN 'release_year'
         END AS reason
  FROM v
)
, d AS (
  SELECT file_name, count(DISTINCT received_at)::BIGINT AS deliveries, max(received_at) AS last_received_at
  FROM export_records GROUP BY file_name
), c AS (
  SELECT file_name, count(*)::BIGINT AS data_records,
         count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
         count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected
  FROM r GROUP BY file_name
), h AS (
  SELECT e.file_name,
         bool_or(CASE WHEN starts_with(e.record, chr(65279)) THEN e.record[2:] ELSE e.record END
                 = 'show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description') AS header_ok
  FROM export_records e JOIN latest l USING (file_name, received_at) WHERE e.record_no = 0 GROUP BY e.file_name
)
SELECT d.file_name, d.deliveries, coalesce(c.data_records, 0)::BIGINT AS data_records,
       coalesce(c.accepted, 0)::BIGINT AS accepted, coalesce(c.rejected, 0)::BIGINT AS rejected,
       coalesce(h.header_ok, false) AS header_ok, d.last_received_at
FROM d LEFT JOIN c USING (file_name) LEFT JOIN h USING (file_name)
