SELECT concat_ws(',',
  coalesce(CASE WHEN "show_id"::VARCHAR = '' OR regexp_matches("show_id"::VARCHAR, '[,"\n\r]') THEN '"' || replace("show_id"::VARCHAR, '"', '""') || '"' ELSE "show_id"::VARCHAR END, ''),
  coalesce(CASE WHEN "type"::VARCHAR = '' OR regexp_matches("type"::VARCHAR, '[,"\n\r]') THEN '"' || replace("type"::VARCHAR, '"', '""') || '"' ELSE "type"::VARCHAR END, ''),
  coalesce(CASE WHEN "title"::VARCHAR = '' OR regexp_matches("title"::VARCHAR, '[,"\n\r]') THEN '"' || replace("title"::VARCHAR, '"', '""') || '"' ELSE "title"::VARCHAR END, ''),
  coalesce(CASE WHEN "director"::VARCHAR = '' OR regexp_matches("director"::VARCHAR, '[,"\n\r]') THEN '"' || replace("director"::VARCHAR, '"', '""') || '"' ELSE "director"::VARCHAR END, ''),
  coalesce(CASE WHEN "cast"::VARCHAR = '' OR regexp_matches("cast"::VARCHAR, '[,"\n\r]') THEN '"' || replace("cast"::VARCHAR, '"', '""') || '"' ELSE "cast"::VARCHAR END, ''),
  coalesce(CASE WHEN "country"::VARCHAR = '' OR regexp_matches("country"::VARCHAR, '[,"\n\r]') THEN '"' || replace("country"::VARCHAR, '"', '""') || '"' ELSE "country"::VARCHAR END, ''),
  coalesce(CASE WHEN "date_added"::VARCHAR = '' OR regexp_matches("date_added"::VARCHAR, '[,"\n\r]') THEN '"' || replace("date_added"::VARCHAR, '"', '""') || '"' ELSE "date_added"::VARCHAR END, ''),
  coalesce(CASE WHEN "release_year"::VARCHAR = '' OR regexp_matches("release_year"::VARCHAR, '[,"\n\r]') THEN '"' || replace("release_year"::VARCHAR, '"', '""') || '"' ELSE "release_year"::VARCHAR END, ''),
  coalesce(CASE WHEN "rating"::VARCHAR = '' OR regexp_matches("rating"::VARCHAR, '[,"\n\r]') THEN '"' || replace("rating"::VARCHAR, '"', '""') || '"' ELSE "rating"::VARCHAR END, ''),
  coalesce(CASE WHEN "duration"::VARCHAR = '' OR regexp_matches("duration"::VARCHAR, '[,"\n\r]') THEN '"' || replace("duration"::VARCHAR, '"', '""') || '"' ELSE "duration"::VARCHAR END, ''),
  coalesce(CASE WHEN "listed_in"::VARCHAR = '' OR regexp_matches("listed_in"::VARCHAR, '[,"\n\r]') THEN '"' || replace("listed_in"::VARCHAR, '"', '""') || '"' ELSE "listed_in"::VARCHAR END, ''),
  coalesce(CASE WHEN "description"::VARCHAR = '' OR regexp_matches("description"::VARCHAR, '[,"\n\r]') THEN '"' || replace("description"::VARCHAR, '"', '""') || '"' ELSE "description"::VARCHAR END, '')
) AS record
FROM titles
