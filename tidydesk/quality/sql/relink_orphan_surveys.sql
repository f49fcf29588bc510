SELECT s.survey_id, count(c.contact_key) OVER (PARTITION BY s.survey_id) AS candidates,
    c.interaction_id AS matched_interaction_id, (s.recorded_date - c.recorded_date)::INTEGER AS lag_days,
    s.agent_key = c.agent_key AS same_agent
FROM survey_rows s
LEFT JOIN contact_rows c ON c.person_id = s.employee_id AND s.recorded_date - c.recorded_date BETWEEN 0 AND 7
WHERE s.contact_key NOT IN (SELECT lower(trim(interaction_id, ' ')) FROM interaction)
QUALIFY row_number() OVER (
    PARTITION BY s.survey_id
    ORDER BY same_agent DESC, lag_days, c.interaction_time DESC NULLS LAST, c.interaction_id) = 1
