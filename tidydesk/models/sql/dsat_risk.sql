SELECT c.interaction_id, c.recorded_date, count(survey_id) AS surveys,
    count(*) FILTER (dsat_flag = 'Yes') AS dsat_surveys
FROM contact_rows c LEFT JOIN survey_rows USING (contact_key)
WHERE c.recorded_date >= DATE '2026-01-01'
GROUP BY ALL
