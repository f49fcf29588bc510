WITH figures(kpi, measured, target_low, target_high) AS (
    SELECT 'resolution_rate', avg(if(call_disposition = 'Resolved', 100, 0)), 70::DOUBLE, 75::DOUBLE
    FROM interaction_rows
    UNION ALL SELECT 'handle_minutes', avg(handle_time_seconds) / 60, 6, 8 FROM interaction_rows
    UNION ALL SELECT 'callback_rate', avg(if(callback_flag = 'Yes', 100, 0)), NULL, 10 FROM interaction_rows
    UNION ALL SELECT 'abandonment_rate', avg(if(call_disposition = 'Abandoned', 100, 0)), NULL, 5 FROM interaction_rows
    UNION ALL SELECT 'csat_of_scale', 100 * avg(csat_score) / 6, 75, NULL FROM survey_rows
    UNION ALL SELECT 'dsat_rate', avg(if(dsat_flag = 'Yes', 100, 0)), NULL, 15 FROM survey_rows
    UNION ALL SELECT 'kc_quiz_score', avg(kc_quiz_score), 80, NULL FROM performance_rows
    UNION ALL SELECT 'adherence_pct', avg(adherence_pct), 85, NULL FROM schedule_rows
    UNION ALL SELECT 'shrinkage_pct', avg(shrinkage_pct), 20, 35 FROM schedule_rows
    UNION ALL SELECT 'absenteeism_rate', avg(absenteeism), 5, 10 FROM schedule_rows
)
SELECT *, CASE
    WHEN measured < target_low THEN 'below'
    WHEN measured > target_high OR (measured = target_high AND kpi IN ('dsat_rate', 'callback_rate')) THEN 'above'
    WHEN measured IS NOT NULL THEN 'within' END AS status
FROM figures
