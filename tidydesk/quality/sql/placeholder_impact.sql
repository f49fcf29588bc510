WITH observations AS (
    SELECT 'avg_handle' AS kpi, handle_time_seconds::DOUBLE AS figure,
        copy_rank = 1 AND real_seconds IS NOT NULL AS is_strict
    FROM interaction_rows
    UNION ALL SELECT 'callback_rate', if(callback_flag = 'Yes', 100, 0),
        copy_rank = 1 AND lower(trim(raw.callback_flag, ' ')) IN ('yes', 'y', '1', 'true', 'no', 'n', '0', 'false')
    FROM interaction_rows
    UNION ALL SELECT 'resolution_rate', if(call_disposition = 'Resolved', 100, 0),
        copy_rank = 1 AND trim(raw.call_disposition, ' ') <> ''
    FROM interaction_rows
    UNION ALL SELECT 'dsat_rate', if(dsat_flag = 'Yes', 100, 0), stated_dsat IS NOT NULL FROM survey_rows
    UNION ALL SELECT unnest(['avg_handle', 'callback_rate', 'resolution_rate', 'dsat_rate']), NULL, NULL
)
SELECT kpi, avg(figure) AS reported, avg(figure) FILTER (is_strict) AS strict,
    count(figure) AS reported_rows, count(figure) FILTER (is_strict) AS strict_rows
FROM observations
GROUP BY kpi
