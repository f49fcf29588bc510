SELECT survey_id, stated_dsat,
    coalesce(stated_dsat IS NOT NULL AND recorded_date < DATE '2026-01-01', false) AS is_training
FROM survey_rows
WHERE verbatim_comment <> ''
