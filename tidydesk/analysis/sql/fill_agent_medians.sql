SELECT interaction_id, agent_key AS agent_id, coalesce(own, agent_median, overall) AS handle_seconds,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN agent_median IS NOT NULL THEN 'agent'
        WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS source,
    agent_median, handle_seconds / agent_median AS ratio_to_median
FROM (
    SELECT interaction_id, agent_key, real_seconds::DOUBLE AS own,
        median(own) OVER (PARTITION BY agent_key) AS agent_median, median(own) OVER () AS overall
    FROM contact_rows)
