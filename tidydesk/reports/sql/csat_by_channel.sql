SELECT channel, count(*) AS total_surveys, round(sum(100 * csat_score) / count(*)) / 100 AS avg_csat,
    round(avg(if(csat_score >= 4, 10000, 0))) / 100 AS csat_pct,
    round(avg(if(dsat_flag = 'Yes', 10000, 0))) / 100 AS dsat_rate
FROM survey_rows
GROUP BY channel
