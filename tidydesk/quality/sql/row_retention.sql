SELECT *, raw_rows - clean_rows AS removed_rows, 100 * clean_rows / nullif(raw_rows, 0) AS retention_pct
FROM (
    SELECT 'interaction' AS table_name, (SELECT count(*) FROM interaction) AS raw_rows, count(*) AS clean_rows
    FROM interaction_rows
    UNION ALL SELECT 'performance', (SELECT count(*) FROM performance), count(*) FROM performance_rows
    UNION ALL SELECT 'survey_report', (SELECT count(*) FROM survey_report), count(*) FROM survey_rows
    UNION ALL SELECT 'schedule_adherence', (SELECT count(*) FROM schedule_adherence), count(*) FROM schedule_rows)
