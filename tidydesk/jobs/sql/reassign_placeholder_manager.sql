SELECT table_name, count(manager_name) AS row_count,
    count(*) FILTER (manager_name = 'Avinash Maurya') AS updated_rows, 0::BIGINT AS old_name_rows,
    count(*) FILTER (manager_name IN ('Avinash Maurya', 'Joseph Shankar')) AS new_name_rows,
    count(DISTINCT if(manager_name = 'Avinash Maurya', 'Joseph Shankar', manager_name)) AS managers
FROM (
    SELECT unnest(['interaction', 'performance', 'survey_report', 'schedule_adherence']) AS table_name,
        NULL AS manager_name
    UNION ALL SELECT 'interaction', manager_name FROM interaction_rows
    UNION ALL SELECT 'performance', manager_name FROM performance_rows
    UNION ALL SELECT 'survey_report', manager_name FROM survey_rows
    UNION ALL SELECT 'schedule_adherence', manager_name FROM schedule_rows)
GROUP BY table_name
