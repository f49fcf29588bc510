SELECT 'interaction' AS table_name, min(recorded_date) AS first_date, max(recorded_date) AS last_date,
    count(DISTINCT month) AS distinct_months
FROM interaction_rows
UNION ALL SELECT 'performance', (min(report_month) || '-01')::DATE, (max(report_month) || '-01')::DATE,
    count(DISTINCT report_month)
FROM performance_rows
UNION ALL SELECT 'survey_report', min(recorded_date), max(recorded_date), count(DISTINCT month) FROM survey_rows
UNION ALL SELECT 'schedule_adherence', min(recorded_date), max(recorded_date), count(DISTINCT month) FROM schedule_rows
