-- The clean interactions without the drawn date, and with the helper columns that other statements share.
SELECT *,
    trim(raw.interaction_id, ' ') || if(copy_rank > 1, '_' || copy_rank, '') AS interaction_id,
    if(coalesce(name_parts[1], name_parts[2]) IS NULL, 'James Carter',
        coalesce(name_parts[1], 'Alex') || ' ' || coalesce(name_parts[2], 'Smith')) AS agent_name,
    if(coalesce(name_parts[3], name_parts[4]) IS NULL, 'Maria Johnson',
        coalesce(name_parts[3], 'Sam') || ' ' || coalesce(name_parts[4], 'Brown')) AS employee_name,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(team_name, '\pL+|\PL')], '') AS team,
    strftime(recorded_date, '%Y-%m') AS month,
    recorded_date + interaction_time::TIME AS start,
    if(handle_time_seconds IN (0, 9999), NULL, handle_time_seconds) AS real_seconds
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY contact_key ORDER BY raw.handle_time_seconds DESC NULLS LAST, raw)::INTEGER AS copy_rank
    FROM cleaned_deliveries
    WHERE is_complete AND delivery_id IS NULL)
