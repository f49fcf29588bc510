SELECT interaction_id, copy_rank, agent_location, recorded_date, interaction_time,
    COLUMNS('_time_seconds$')::DOUBLE, filled_durations
FROM prepared_rows
