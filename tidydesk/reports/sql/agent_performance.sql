SELECT employee_id, agent_name, team AS team_name, manager_name, count(*) AS row_count,
    coalesce(sum(total_callbacks), 0)::BIGINT AS total_callbacks,
    avg(schedule_adherence_pct) AS measured_adherence, avg(resource_utilization_pct) AS measured_util,
    avg(nice_evaluation_score) AS measured_nice, avg(kc_quiz_score) AS measured_kc,
    avg(comms_audit_score) AS measured_comms, avg(aht_seconds) AS measured_aht,
    avg(callback_rate_pct) AS measured_callback
FROM performance_rows
GROUP BY employee_id, agent_name, team, manager_name
