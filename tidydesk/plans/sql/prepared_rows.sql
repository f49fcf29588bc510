-- The clean interactions that have a time, with missing durations set to their medians.
SELECT * REPLACE (
        coalesce(agent_location, 'Other') AS agent_location,
        coalesce(handle_time_seconds, median(handle_time_seconds::DECIMAL(18, 6)) OVER ()) AS handle_time_seconds,
        coalesce(hold_time_seconds, median(hold_time_seconds::DECIMAL(18, 6)) OVER ()) AS hold_time_seconds,
        coalesce(wrap_time_seconds, median(wrap_time_seconds::DECIMAL(18, 6)) OVER ()) AS wrap_time_seconds),
    (3 - list_count([r.handle_time_seconds, r.hold_time_seconds, r.wrap_time_seconds]))::INTEGER AS filled_durations
FROM interaction_rows r
WHERE interaction_time IS NOT NULL
