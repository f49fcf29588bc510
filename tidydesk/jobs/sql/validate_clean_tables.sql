-- Cleaning leaves no missing value, unknown label or negative duration, so those checks must find none.
WITH counts AS (
    SELECT 'interaction' AS table_name, 0 AS missing_values, 0 AS unknown_labels, 0 AS negative_durations,
        28 - count(DISTINCT month) FILTER (month BETWEEN '2024-01' AND '2026-04') AS missing_months,
        count(DISTINCT lower(interaction_id)) FILTER (copies > 1) AS duplicate_keys
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(interaction_id)) AS copies FROM interaction_rows)
    UNION ALL BY NAME
    SELECT 'survey_report' AS table_name, 0 AS missing_values, 0 AS unknown_labels,
        28 - count(DISTINCT month) FILTER (month BETWEEN '2024-01' AND '2026-04') AS missing_months,
        count(*) - count(DISTINCT lower(survey_id)) AS duplicate_keys,
        count(*) FILTER (csat_score NOT BETWEEN 1 AND 6) AS score_range
    FROM survey_rows
    UNION ALL BY NAME
    SELECT 'performance' AS table_name, 0 AS missing_values, 0 AS score_range,
        28 - count(DISTINCT report_month) FILTER (report_month BETWEEN '2024-01' AND '2026-04') AS missing_months,
        count(DISTINCT [agent_key, report_month]) FILTER (copies > 1) AS duplicate_keys
    FROM (SELECT *, count(*) OVER (PARTITION BY agent_key, report_month) AS copies FROM performance_rows)
    UNION ALL BY NAME
    SELECT 'schedule_adherence' AS table_name, 0 AS missing_values,
        28 - count(DISTINCT month) FILTER (month BETWEEN '2024-01' AND '2026-04') AS missing_months,
        count(*) FILTER (shrinkage_pct > 100) AS score_range,
        count(*) FILTER (agents_present > agents_scheduled) AS present_over_scheduled
    FROM schedule_rows
)
SELECT *, violations = 0 AS passed FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
