-- Per UTC day of change: events, late events and the longest delay in seconds.
WITH ev AS (SELECT DISTINCT ON (change_id) change_id, changed_at, arrived_at FROM title_changes),
d AS (SELECT CAST(changed_at AS DATE) AS change_date,
             epoch_us(arrived_at) - epoch_us(changed_at) AS delay FROM ev)
SELECT change_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE delay > 86400000000)::BIGINT AS late_events,
       (max(delay) // 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY change_date
