SELECT split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name, value
FROM (
    SELECT count(*) AS "rows *",
        count(*) - count(COLUMNS('^(.*_id|interaction_date|handle_time_seconds|call_disposition|country)$'))
            AS "nulls \1",
        count(*) - count(nullif(trim(COLUMNS('^(.*st_name)$'), ' '), '')) AS "blanks \1",
        count(DISTINCT [lower(COLUMNS('^(interaction_date|channel|call_disposition|shift|country)$'))])
            AS "distinct \1",
        count(DISTINCT [person_id]) AS "distinct person_id",
        count(DISTINCT lower(interaction_id)) FILTER (copies > 1) AS "duplicate_keys interaction_id",
        count(*) FILTER (least(handle_time_seconds, hold_time_seconds, wrap_time_seconds) < 0) AS "negative_rows *",
        count(*) FILTER (coalesce(agent_id, person_id::VARCHAR, interaction_date) IS NULL) AS "ghost_rows *"
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(interaction_id)) AS copies FROM raw_interactions)
) UNPIVOT (value FOR name IN (COLUMNS(*)))
