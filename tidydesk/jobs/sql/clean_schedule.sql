SELECT team_name, manager_name, recorded_date,
    array_to_string([name FOR name IN json_keys(to_json(s))
        IF regexp_matches(name, '_hours$|_pct$|^agents_') AND (to_json(s) ->> name) IS NULL], ',') AS filled_columns
FROM schedule_rows s
