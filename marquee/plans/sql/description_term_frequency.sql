-- Occurrences of each non-stop description word and rows containing it.
WITH w AS (
  SELECT row_number() OVER () AS rid,
         unnest(string_split(lower(replace(nullif(description, ''), 'İ', 'i' || chr(775))), ' ')) AS word
  FROM titles
), f AS (
  SELECT rid, word FROM w
  WHERE word NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'so', 'yet', 'for', 'nor',
    'is', 'am', 'are', 'was', 'were', 'be', 'been', 'being', 'do', 'does', 'did',
    'have', 'has', 'had', 'can', 'will', 'shall', 'should', 'could', 'would', 'might',
    'may', 'must', 'if', 'either', 'neither', 'at', 'on', 'in', 'out', 'up', 'down', 'by',
    'to', 'with', 'from', 'about', 'over', 'under', 'into', 'through', 'before', 'after',
    'between', 'among', 'around', 'above', 'below', 'behind', 'beside', 'beyond', 'during',
    'inside', 'outside', 'toward', 'against', 'upon', 'I', 'you', 'he', 'she', 'it', 'we',
    'they', 'me', 'him', 'her', 'us', 'them', 'my', 'your', 'his', 'its', 'our', 'their',
    'this', 'that', 'these', 'those', 'there', 'here', 'who', 'whom', 'whose', 'which',
    'what', 'why', 'how', 'when', 'where', 'now', 'then', 'very', 'just', 'only', 'all',
    'any', 'no', 'not', 'than', 'as', 'of')
)
SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT rid)::BIGINT AS titles FROM f GROUP BY word
