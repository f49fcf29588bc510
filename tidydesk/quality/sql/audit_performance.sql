SELECT split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name, value
FROM (
    SELECT count(*) AS "rows *",
        count(*) - count(COLUMNS('^(.*_id|.*_name|report_month|aht_seconds|nice_.*|schedule_.*)$')) AS "nulls \1",
        count(DISTINCT [lower(COLUMNS('^(.*_name|report_month)$'))]) AS "distinct \1",
        min(COLUMNS('^(.*_score|schedule_.*|aht_seconds)$')) AS "min \1",
        max(COLUMNS('^(.*_score|schedule_.*|aht_seconds)$')) AS "max \1"
    FROM raw_performance
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
