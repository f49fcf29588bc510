-- Every raw interaction and feed row with its values cleaned, and the row as delivered in "raw".
SELECT raw, delivery_id, received_at,
    lower(trim(interaction_id, ' ')) AS contact_key,
    lower(trim(raw.agent_id, ' ')) AS agent_key,
    trim(raw.agent_id, ' ') AS agent_id,
    trim(raw.agent_location, ' ') AS agent_location,
    try_cast(round(raw.person_id) AS BIGINT) AS person_id,
    CASE
        WHEN lower(trim(country, ' ')) IN ('us', 'usa', 'u.s.', 'united states') THEN 'U.S.'
        WHEN lower(trim(country, ' ')) IN ('canada', 'can') THEN 'Canada'
        ELSE 'Other' END AS country,
    CASE lower(trim(channel, ' ')) WHEN 'chat' THEN 'Chat' WHEN 'call' THEN 'Call' ELSE 'Portal' END AS channel,
    day AS recorded_date,
    CASE WHEN trim(interaction_time, ' ') SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        THEN trim(interaction_time, ' ') END AS interaction_time,
    try_cast(if(COLUMNS('_seconds$') >= 0, COLUMNS('_seconds$'), NULL)::VARCHAR AS DECIMAL(10, 2)),
    coalesce(MAP {
        'abandoned': 'Abandoned', 'resolved': 'Resolved', 'escalated': 'Escalated', 'transferred': 'Transferred',
        'follow-up required': 'Appreciation', 'voicemail': 'Voicemail', 'voice mail': 'Voicemail'
    }[lower(trim(call_disposition, ' '))], 'Follow-Up') AS call_disposition,
    if(lower(trim(callback_flag, ' ')) IN ('no', 'n', '0', 'false'), 'No', 'Yes') AS callback_flag,
    coalesce(nullif(trim(manager_name, ' '), ''), 'Avinash Maurya') AS manager_name,
    coalesce(nullif(trim(team_name, ' '), ''), 'Team Eta') AS team_name,
    coalesce(MAP {'morning': 'Morning', 'afternoon': 'Afternoon', 'night': 'Night'}[lower(trim(shift, ' '))],
        'Evening') AS shift,
    coalesce(nullif(lower(trim(business_domain, ' ')), ''), 'IT Concern') AS business_domain,
    [nullif(upper(trim(part, ' ')[1]) || lower(trim(part, ' ')[2:]), '')
        FOR part IN [agent_first_name, agent_last_name, employee_first_name, employee_last_name]] AS name_parts,
    raw.agent_id IS NOT NULL AND interaction_date IS NOT NULL
        AND try_cast(raw.person_id AS BIGINT) IS NOT NULL AS is_complete
FROM raw_deliveries raw LEFT JOIN readable_dates ON text = interaction_date
