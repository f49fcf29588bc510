-- The clean agent scores, with null for every measure that cleaning draws.
SELECT *,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(team_name, '\pL+|\PL')], '') AS team,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(manager_name, '\pL+|\PL')], '')
        AS manager
FROM (
    SELECT raw,
        trim(raw.employee_id, ' ') AS employee_id,
        lower(trim(raw.employee_id, ' ')) AS agent_key,
        coalesce(nullif(trim(raw.agent_name, ' '), ''), agent.agent_name, 'Alex Smith') AS agent_name,
        coalesce(nullif(upper(trim(raw.manager_name, ' ')[1]) || lower(trim(raw.manager_name, ' ')[2:]), ''),
            agent.manager_name, 'Avinash Maurya') AS manager_name,
        coalesce(nullif(upper(trim(raw.team_name, ' ')[1]) || lower(trim(raw.team_name, ' ')[2:]), ''),
            agent.team_name, 'Team Eta') AS team_name,
        strftime(day, '%Y-%m') AS report_month,
        if(COLUMNS('_score$|(adherence|utilization)_pct$') >= 0,
            least(COLUMNS('_score$|(adherence|utilization)_pct$'), 100), NULL)::VARCHAR::DECIMAL(10, 2),
        try_cast(if(aht_seconds >= 0, nullif(aht_seconds, 9999), NULL)::VARCHAR AS DECIMAL(10, 2)) AS aht_seconds,
        try_cast(round(total_callbacks) AS BIGINT) AS total_callbacks,
        try_cast(if(COLUMNS('^callback_|^average_') >= 0, COLUMNS('^callback_|^average_'), NULL)::VARCHAR
            AS DECIMAL(10, 2))
    FROM raw_performance raw
    JOIN readable_months ON text = raw.report_month AND day IS NOT NULL
    LEFT JOIN agent_lookup agent ON agent.agent_id = lower(trim(raw.employee_id, ' '))
    WHERE raw.employee_id IS NOT NULL AND raw.agent_name IS NOT NULL)
