WITH fences AS (
    SELECT quantile_cont(handle_time_seconds, 0.25) AS q1, quantile_cont(handle_time_seconds, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM prepared_rows
)
SELECT interaction_id, copy_rank, agent_id, r.handle_time_seconds::DOUBLE AS handle_time_seconds,
    if(r.handle_time_seconds < low, 'low', 'high') AS side, if(side = 'low', low, high)::DOUBLE AS fence,
    r.handle_time_seconds IN (0, 9999) AS is_sentinel
FROM prepared_rows r, fences
WHERE r.handle_time_seconds NOT BETWEEN low AND high
