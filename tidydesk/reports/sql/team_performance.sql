SELECT team AS team_name, count(*) AS row_count,
    avg(schedule_adherence_pct) AS measured_adherence, avg(resource_utilization_pct) AS measured_util,
    avg(nice_evaluation_score) AS measured_nice, avg(kc_quiz_score) AS measured_kc,
    avg(comms_audit_score) AS measured_comms, avg(aht_seconds) AS measured_aht,
    rank() OVER (ORDER BY round(avg(100 * schedule_adherence_pct)) DESC NULLS LAST)::INTEGER AS adherence_rank
FROM performance_rows
GROUP BY team
