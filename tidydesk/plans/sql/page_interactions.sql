SELECT row_number() OVER (ORDER BY handle_time_seconds DESC NULLS LAST, interaction_id, copy_rank) AS position,
    interaction_id, agent_id, channel, recorded_date, handle_time_seconds, call_disposition
FROM interaction_rows
QUALIFY position BETWEEN 201 AND 300
