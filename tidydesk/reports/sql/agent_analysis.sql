SELECT * EXCLUDE (hundredths), avg(measured_aht) OVER (PARTITION BY team_name) AS team_aht,
    rank() OVER (PARTITION BY team_name ORDER BY hundredths NULLS LAST)::INTEGER AS team_rank
FROM (
    SELECT agent_key AS employee_id, first(team ORDER BY report_month DESC, team) AS team_name,
        count(DISTINCT report_month) AS months, avg(aht_seconds) AS measured_aht,
        round(avg(100 * aht_seconds)) AS hundredths
    FROM performance_rows
    GROUP BY agent_key)
