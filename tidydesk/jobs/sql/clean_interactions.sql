SELECT interaction_id, agent_id, agent_name, agent_location, person_id, employee_name, country, channel,
    interaction_time, COLUMNS('_time_seconds$'), call_disposition, callback_flag, manager_name, team_name, shift,
    business_domain, copy_rank, recorded_date
FROM interaction_rows
