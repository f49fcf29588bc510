WITH figures AS (
    SELECT 'interaction' AS table_name, count(*) AS rows, 100 * avg(list_avg([*COLUMNS(*)])) AS null_pct
    FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM raw_interactions)
    UNION ALL SELECT 'performance', count(*), 100 * avg(list_avg([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM raw_performance)
    UNION ALL SELECT 'survey_report', count(*), 100 * avg(list_avg([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM raw_surveys)
    UNION ALL SELECT 'schedule_adherence', count(*), 100 * avg(list_avg([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM raw_schedule)
)
SELECT * FROM figures UNPIVOT INCLUDE NULLS (value FOR check_name IN (rows, null_pct))
