-- Typed catalog rows of the valid data records of each file's latest delivery.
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
SELECT fields[1] AS "show_id",
       fields[2] AS "type",
       fields[3] AS "title",
       fields[4] AS "director",
       fields[5] AS "cast",
       fields[6] AS "country",
       fields[7] AS "date_added",
       CAST(fields[8] AS BIGINT) AS release_year,
       fields[9] AS "rating",
       fields[10] AS "duration",
       fields[11] AS "listed_in",
       fields[12] AS "description"
FROM r WHERE reason IS NULL
