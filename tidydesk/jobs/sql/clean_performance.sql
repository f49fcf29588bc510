SELECT employee_id, agent_name, manager_name, team_name, report_month, total_callbacks,
    array_to_string([name FOR name IN json_keys(to_json(p))
        IF regexp_matches(name, '_(pct|score|seconds)$') AND (to_json(p) ->> name) IS NULL], ',') AS filled_columns
FROM performance_rows p
