WITH marked AS (
    SELECT *, if(start <= lag(start) OVER history + INTERVAL 72 HOURS, 0, 1) AS opens
    FROM contact_rows
    WHERE start IS NOT NULL
    WINDOW history AS (PARTITION BY person_id ORDER BY start, interaction_id)
)
SELECT person_id, min(start) AS first_start, max(start) AS last_start, count(*) AS contacts,
    count(DISTINCT agent_key) AS agents, sum(real_seconds)::DECIMAL(20, 2) AS handle_seconds,
    last(call_disposition ORDER BY start, interaction_id) AS last_disposition
FROM (SELECT *, sum(opens) OVER (PARTITION BY person_id ORDER BY start, interaction_id) AS episode FROM marked)
GROUP BY person_id, episode
