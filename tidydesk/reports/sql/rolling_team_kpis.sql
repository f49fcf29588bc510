SELECT DISTINCT team AS team_name, recorded_date,
    count(*) OVER (PARTITION BY team, recorded_date) AS interactions,
    count(*) OVER recent AS interactions_28d,
    sum(handle_time_seconds) OVER recent / count(handle_time_seconds) OVER recent AS avg_handle_28d,
    sum(if(call_disposition = 'Resolved', 100, 0)) OVER recent / count(*) OVER recent AS resolution_rate_28d
FROM interaction_rows
WHERE recorded_date IS NOT NULL
WINDOW recent AS (PARTITION BY team ORDER BY recorded_date RANGE INTERVAL 27 DAYS PRECEDING)
