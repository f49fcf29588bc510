SELECT 'card' AS visual, label, value, NULL::DOUBLE AS share_pct
FROM (
    SELECT count(*) AS total_interactions, avg(handle_time_seconds) / 60 AS avg_handle_minutes,
        avg(if(call_disposition = 'Resolved', 100, 0)) AS resolution_rate,
        avg(if(callback_flag = 'Yes', 100, 0)) AS callback_rate,
        (SELECT avg(csat_score) FROM survey_rows) AS avg_csat,
        (SELECT avg(if(dsat_flag = 'Yes', 100, 0)) FROM survey_rows) AS dsat_rate
    FROM interaction_rows
) UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL
SELECT visual, label, count(*), 100 * count(*) / (SELECT count(*) FROM interaction_rows)
FROM (SELECT coalesce(month, 'undated') AS month, channel, call_disposition AS disposition FROM interaction_rows)
    UNPIVOT (label FOR visual IN (COLUMNS(*)))
GROUP BY visual, label
