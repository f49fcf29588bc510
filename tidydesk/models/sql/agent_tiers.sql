SELECT agent_key AS agent_id, avg(schedule_adherence_pct) AS adherence, avg(resource_utilization_pct) AS util,
    avg(comms_audit_score) AS comms, avg(nice_evaluation_score) AS nice, avg(kc_quiz_score) AS kc
FROM performance_rows
GROUP BY agent_key
HAVING adherence + util + comms + nice + kc IS NOT NULL
