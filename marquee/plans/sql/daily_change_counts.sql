-- Distinct events and listings per UTC day of change and normalized operation.
WITH ev AS (SELECT DISTINCT ON (change_id) change_id, show_id, lower(trim(op, ' ')) AS op,
                   CAST(changed_at AS DATE) AS change_date FROM title_changes)
SELECT change_date, op, count(*)::BIGINT AS events, count(DISTINCT show_id)::BIGINT AS shows
FROM ev GROUP BY 1, 2
