SELECT table_name, lower(first_key) AS key_1, lower(second_key) AS key_2,
    count(*) AS copies, count(DISTINCT whole_row) AS variants
FROM (
    SELECT 'interaction' AS table_name, interaction_id AS first_key, NULL AS second_key, to_json(r) AS whole_row
    FROM raw_interactions r
    UNION ALL SELECT 'survey_report', survey_id, NULL, to_json(r) FROM raw_surveys r
    UNION ALL SELECT 'performance', employee_id, report_month, to_json(r) FROM raw_performance r
    UNION ALL SELECT 'schedule_adherence', schedule_date, team_name, to_json(r) FROM raw_schedule r)
GROUP BY ALL
HAVING copies > 1
