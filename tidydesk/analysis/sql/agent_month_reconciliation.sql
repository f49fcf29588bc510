SELECT agent_key AS agent_id, month, coalesce(reports, 0) AS performance_rows, coalesce(handled, 0) AS contacts,
    coalesce(answers, 0) AS surveys, reported_aht, observed_aht, reported_aht / observed_aht AS aht_ratio,
    resolution_rate, avg_csat
FROM (
    SELECT agent_key, report_month AS month, count(*) AS reports, avg(nullif(aht_seconds, 0)) AS reported_aht
    FROM performance_rows GROUP BY ALL
) FULL JOIN (
    SELECT agent_key, month, count(*) AS handled, avg(real_seconds) AS observed_aht,
        avg(if(call_disposition = 'Resolved', 100, 0)) AS resolution_rate
    FROM contact_rows WHERE month IS NOT NULL GROUP BY ALL
) USING (agent_key, month) FULL JOIN (
    SELECT agent_key, month, count(*) AS answers, avg(csat_score) AS avg_csat
    FROM survey_rows WHERE month IS NOT NULL GROUP BY ALL
) USING (agent_key, month)
