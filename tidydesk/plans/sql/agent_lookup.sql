SELECT agent_key AS agent_id, interaction_id AS source_interaction_id, agent_name, manager_name, team_name,
    count(*) OVER (PARTITION BY agent_key) AS interactions
FROM interaction_rows
QUALIFY row_number() OVER (PARTITION BY agent_key ORDER BY interaction_id, copy_rank) = 1
