SELECT date_trunc('hour', changed_at) AS hour_start, count(DISTINCT change_id) AS events, count(DISTINCT show_id) AS listings
FROM title_changes WHERE arrived_at <= changed_at + INTERVAL 24 HOURS GROUP BY 1
