SELECT table_name, record_key, array_to_string(failures, ',') AS reasons, list_count(failures) = 3 AS all_failed
FROM (
    SELECT 'interaction' AS table_name, interaction_id AS record_key, [
        if(agent_id IS NULL, 'agent_id', NULL),
        if(try_cast(person_id AS BIGINT) IS NULL, 'person_id', NULL),
        if(interaction_date IS NULL, 'interaction_date', NULL)] AS failures
    FROM raw_interactions
    UNION ALL SELECT 'survey_report', survey_id, [
        if(try_cast(employee_id AS BIGINT) IS NULL, 'employee_id', NULL),
        if(agent_id IS NULL, 'agent_id', NULL),
        if(csat_score = 0 OR try_cast(csat_score::VARCHAR AS DECIMAL(5, 2)) IS NULL, 'csat_score', NULL)]
    FROM raw_surveys
    UNION ALL SELECT 'performance', employee_id, [
        if(employee_id IS NULL, 'employee_id', NULL),
        if(agent_name IS NULL, 'agent_name', NULL),
        if(day IS NULL, 'report_month', NULL)]
    FROM performance LEFT JOIN readable_months ON text = report_month)
WHERE list_count(failures) > 0
