SELECT team AS team_name, count(*) AS total_records,
    avg(adherence_pct) AS measured_adherence, avg(shrinkage_pct) AS measured_shrinkage,
    avg(absenteeism) AS measured_absenteeism, avg(utilization) AS measured_utilization,
    avg(actual_hours) AS measured_actual_hours, avg(agents_present) AS measured_agents_present,
    rank() OVER (ORDER BY round(avg(100 * adherence_pct)) DESC NULLS LAST)::INTEGER AS adherence_rank
FROM schedule_rows
GROUP BY team
