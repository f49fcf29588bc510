SELECT table_name,
    CASE WHEN written IS NULL THEN 'missing' WHEN day IS NOT NULL THEN shape
        WHEN shape IS NOT NULL THEN 'impossible' ELSE 'unmatched' END AS layout,
    count(*) AS row_count, min(day) AS first_date, max(day) AS last_date,
    count(DISTINCT date_trunc('month', day)) AS distinct_months
FROM (
    SELECT 'interaction' AS table_name, interaction_date AS written, layout AS shape, day
    FROM interaction LEFT JOIN readable_dates ON text = interaction_date
    UNION ALL SELECT 'survey_report', survey_date, layout, day
    FROM survey_report LEFT JOIN readable_dates ON text = survey_date
    UNION ALL SELECT 'schedule_adherence', schedule_date, layout, day
    FROM schedule_adherence LEFT JOIN readable_dates ON text = schedule_date
    UNION ALL SELECT 'performance', report_month, layout, day
    FROM performance LEFT JOIN readable_months ON text = report_month)
GROUP BY ALL
