SELECT split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name, value
FROM (
    SELECT count(*) AS "rows *",
        count(*) - count(COLUMNS('^(schedule_date|.*_name|.*_hours|adherence_pct|agents_.*)$')) AS "nulls \1",
        count(DISTINCT [lower(COLUMNS('^(schedule_date|.*_name)$'))]) AS "distinct \1",
        count(DISTINCT [lower(schedule_date), lower(team_name)]) FILTER (copies > 1) AS "duplicate_keys *",
        count(*) FILTER (
            least(scheduled_hours, actual_hours, adherence_pct, shrinkage_pct, agents_scheduled, agents_present) < 0
        ) AS "negative_rows *",
        count(*) FILTER (agents_present > agents_scheduled) AS "present_over_scheduled *"
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(schedule_date), lower(team_name)) AS copies FROM raw_schedule)
) UNPIVOT (value FOR name IN (COLUMNS(*)))
