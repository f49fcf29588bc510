SELECT 'interaction' AS section, *
FROM (
    SELECT count(*) AS total, avg(COLUMNS('^(.*)_time_seconds$')) AS "avg_\1",
        avg(if(call_disposition = 'Abandoned', 100, 0)) AS abandonment_rate,
        avg(if(call_disposition = 'Escalated', 100, 0)) AS escalation_rate,
        avg(if(call_disposition = 'Resolved', 100, 0)) AS resolution_rate,
        avg(if(call_disposition = 'Transferred', 100, 0)) AS transfer_rate,
        avg(if(callback_flag = 'Yes', 100, 0)) AS callback_rate
    FROM interaction_rows
) UNPIVOT INCLUDE NULLS (measured FOR kpi IN (COLUMNS(*)))
UNION ALL SELECT 'survey', *
FROM (
    SELECT count(*) AS total, avg(csat_score) AS avg_csat, avg(if(csat_score >= 4, 100, 0)) AS csat_pct,
        avg(if(dsat_flag = 'Yes', 100, 0)) AS dsat_rate,
        100 * count(*) / (SELECT nullif(count(*), 0) FROM interaction_rows) AS survey_rate
    FROM survey_rows
) UNPIVOT INCLUDE NULLS (measured FOR kpi IN (COLUMNS(*)))
UNION ALL SELECT 'performance', *
FROM (SELECT avg(COLUMNS('^(.*_pct|.*_score|aht_seconds)$')) AS "\1" FROM performance_rows)
    UNPIVOT INCLUDE NULLS (measured FOR kpi IN (COLUMNS(*)))
UNION ALL SELECT 'schedule', *
FROM (
    SELECT avg(COLUMNS('^(.*_pct)$')) AS "\1", avg(absenteeism) AS absenteeism_rate, avg(utilization) AS utilization_pct
    FROM schedule_rows
) UNPIVOT INCLUDE NULLS (measured FOR kpi IN (COLUMNS(*)))
