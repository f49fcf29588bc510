SELECT interaction_id, real_seconds,
    coalesce(real_seconds IS NOT NULL AND recorded_date < DATE '2026-01-01', false) AS is_training
FROM contact_rows
