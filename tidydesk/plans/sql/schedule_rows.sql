-- The clean staffing table without the drawn date, with null for every measure that cleaning draws.
SELECT *,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(team_name, '\pL+|\PL')], '') AS team,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(manager_name, '\pL+|\PL')], '')
        AS manager,
    strftime(recorded_date, '%Y-%m') AS month,
    100 * (agents_scheduled - agents_present)::DOUBLE / nullif(agents_scheduled, 0) AS absenteeism,
    100 * actual_hours::DOUBLE / nullif(scheduled_hours, 0) AS utilization
FROM (
    SELECT raw, day AS recorded_date,
        coalesce(nullif(upper(trim(raw.team_name, ' ')[1]) || lower(trim(raw.team_name, ' ')[2:]), ''), 'Team Eta')
            AS team_name,
        coalesce(nullif(upper(trim(manager_name, ' ')[1]) || lower(trim(manager_name, ' ')[2:]), ''), 'Joseph Shankar')
            AS manager_name,
        try_cast(if(COLUMNS('_hours$') >= 0, COLUMNS('_hours$'), NULL)::VARCHAR AS DECIMAL(10, 2)),
        if(adherence_pct >= 0, least(adherence_pct, 100), NULL)::VARCHAR::DECIMAL(5, 2) AS adherence_pct,
        try_cast(if(shrinkage_pct >= 0, shrinkage_pct, NULL)::VARCHAR AS DECIMAL(5, 2)) AS shrinkage_pct,
        try_cast(round(if(COLUMNS('^agents_') >= 0, COLUMNS('^agents_'), NULL)) AS BIGINT)
    FROM raw_schedule raw LEFT JOIN readable_dates ON text = schedule_date
    QUALIFY row_number() OVER (PARTITION BY lower(schedule_date), lower(raw.team_name) ORDER BY raw) = 1)
