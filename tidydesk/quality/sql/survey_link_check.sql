SELECT s.survey_id, s.interaction_id,
    CASE
        WHEN s.contact_key NOT IN (SELECT lower(trim(interaction_id, ' ')) FROM interaction) THEN 'orphan'
        WHEN c.contact_key IS NULL THEN 'contact_dropped'
        WHEN s.employee_id <> c.person_id THEN 'other_customer'
        WHEN s.agent_key <> c.agent_key THEN 'other_agent'
        WHEN s.recorded_date < c.recorded_date THEN 'before_contact'
        ELSE 'ok' END AS status,
    (s.recorded_date - c.recorded_date)::INTEGER AS lag_days
FROM survey_rows s LEFT JOIN contact_rows c ON s.contact_key = c.contact_key
