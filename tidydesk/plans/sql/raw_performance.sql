SELECT employee_id, agent_name, manager_name, team_name, report_month,
    if(isfinite(COLUMNS('.*_(pct|score|seconds|callbacks)$')), COLUMNS('.*_(pct|score|seconds|callbacks)$'), NULL)
FROM performance
