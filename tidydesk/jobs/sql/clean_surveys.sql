SELECT survey_id, interaction_id, employee_id, employee_name, agent_id, agent_name, channel, csat_score, dsat_flag,
    verbatim_comment, country, manager_name, recorded_date
FROM survey_rows
