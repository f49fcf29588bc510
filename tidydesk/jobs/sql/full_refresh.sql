SELECT table_name, raw_rows, raw_rows - complete_rows AS incomplete_rows, complete_rows - clean_rows AS duplicate_rows,
    clean_rows, clean_rows AS exported_rows, 100 * clean_rows / nullif(raw_rows, 0) AS retention_pct
FROM (
    SELECT 'interaction' AS table_name, (SELECT count(*) FROM interaction) AS raw_rows,
        count(*) AS complete_rows, count(*) AS clean_rows
    FROM interaction_rows
    UNION ALL SELECT 'performance', (SELECT count(*) FROM performance), count(*), count(*) FROM performance_rows
    UNION ALL SELECT 'survey_report', (SELECT count(*) FROM survey_report),
        (SELECT count(*) FROM survey_report WHERE survey_id IN (SELECT written_id FROM survey_answers)), count(*)
    FROM survey_rows
    UNION ALL SELECT 'schedule_adherence', count(*), count(*), (SELECT count(*) FROM schedule_rows)
    FROM schedule_adherence)
