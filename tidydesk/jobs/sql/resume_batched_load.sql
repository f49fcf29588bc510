SELECT month, count(*) AS stored_rows, count(DISTINCT interaction_id) AS distinct_ids,
    count(*) FILTER (copy_rank > 1) AS suffixed_rows, sum(handle_time_seconds)::DECIMAL(20, 2) AS handle_seconds
FROM interaction_rows
GROUP BY month
