SELECT month, avg(csat_score) AS avg_csat, count(*) AS total_surveys,
    count(*) FILTER (dsat_flag = 'Yes') AS dsat_count, round(10000 * dsat_count / total_surveys) / 100 AS dsat_rate
FROM survey_rows
GROUP BY month
