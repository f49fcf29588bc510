SELECT *, rank() OVER (ORDER BY avg_csat DESC)::INTEGER AS csat_rank
FROM (
    SELECT min(s.manager_name) AS manager_name, round(sum(100 * csat_score) / count(*)) / 100 AS avg_csat,
        count(*) AS total_surveys, count(*) FILTER (dsat_flag = 'Yes') AS dsat_count,
        round(10000 * dsat_count / total_surveys) / 100 AS dsat_rate_pct
    FROM survey_rows s
    GROUP BY lower(s.manager_name))
