WITH winners AS (
    SELECT * FROM cleaned_deliveries WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_key ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT interaction_id, copy_rank, agent_id, person_id, channel, recorded_date, handle_time_seconds, call_disposition,
    team_name, delivery_id
FROM (
    SELECT * FROM interaction_rows WHERE contact_key NOT IN (SELECT contact_key FROM winners)
    UNION ALL BY NAME
    SELECT *, trim(raw.interaction_id, ' ') AS interaction_id, 1 AS copy_rank FROM winners WHERE is_complete)
