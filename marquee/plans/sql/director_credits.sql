-- One row per title and untrimmed director token.
SELECT unnest(string_split(nullif(director, ''), ',')) AS director, director AS other_director,
       title, "cast", rating, type, show_id
FROM titles
