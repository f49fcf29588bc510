SELECT * REPLACE (
    if(isfinite(employee_id), employee_id, NULL) AS employee_id,
    if(isfinite(csat_score), csat_score, NULL) AS csat_score)
FROM survey_report
