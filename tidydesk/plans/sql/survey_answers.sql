-- Each usable answer once per spelling of its id, cleaned but without the drawn date.
SELECT s.survey_id AS written_id,
    trim(s.survey_id, ' ') AS survey_id,
    trim(s.interaction_id, ' ') AS interaction_id,
    lower(trim(s.interaction_id, ' ')) AS contact_key,
    round(s.employee_id)::BIGINT AS employee_id,
    coalesce(names[1], 'Maria Johnson') AS employee_name,
    trim(s.agent_id, ' ') AS agent_id,
    lower(trim(s.agent_id, ' ')) AS agent_key,
    coalesce(names[2], agent.agent_name, 'Alex Smith') AS agent_name,
    CASE lower(trim(channel, ' ')) WHEN 'chat' THEN 'Chat' WHEN 'call' THEN 'Call' ELSE 'Portal' END AS channel,
    s.csat_score::VARCHAR::DECIMAL(5, 2) AS csat_score,
    if(lower(trim(s.dsat_flag, ' ')) = 'yes', 'Yes', 'No') AS dsat_flag,
    MAP {'yes': true, 'no': false}[lower(trim(s.dsat_flag, ' '))] AS stated_dsat,
    trim(verbatim_comment, ' ') AS verbatim_comment,
    CASE
        WHEN lower(trim(country, ' ')) IN ('us', 'usa', 'u.s.', 'u.s.a', 'united states') THEN 'United States'
        WHEN lower(trim(country, ' ')) IN ('canada', 'can', 'ca') THEN 'Canada'
        ELSE 'Other' END AS country,
    coalesce(names[3], agent.manager_name, 'Joseph Shankar') AS manager_name,
    day AS recorded_date,
    strftime(day, '%Y-%m') AS month
FROM (
    SELECT DISTINCT *, [nullif(upper(trim(name, ' ')[1]) || lower(trim(name, ' ')[2:]), '')
        FOR name IN [employee_name, agent_name, manager_name]] AS names
    FROM raw_surveys
    WHERE try_cast(employee_id AS BIGINT) IS NOT NULL AND agent_id IS NOT NULL
        AND csat_score <> 0 AND try_cast(csat_score::VARCHAR AS DECIMAL(5, 2)) IS NOT NULL) s
LEFT JOIN agent_lookup agent ON agent.agent_id = lower(trim(s.agent_id, ' '))
LEFT JOIN readable_dates ON text = survey_date
