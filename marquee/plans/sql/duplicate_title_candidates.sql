-- Normalized title, type and release year shared by two or more distinct show ids.
WITH k AS (
  SELECT DISTINCT trim(regexp_replace(lower(replace(title, 'İ', 'i' || chr(775))), '\s+', ' ', 'g'), ' ') AS norm_title,
         type, release_year, show_id
  FROM titles WHERE release_year IS NOT NULL
)
SELECT norm_title, type, release_year, list_sort(list(show_id)) AS show_ids, count(*)::BIGINT AS listings
FROM k GROUP BY 1, 2, 3 HAVING count(*) >= 2
