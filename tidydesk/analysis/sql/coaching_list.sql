SELECT team AS team_name, report_month AS month,
    row_number() OVER (PARTITION BY team, report_month ORDER BY quiz_score, agent_key)::INTEGER AS priority,
    agent_key AS agent_id, quiz_score, count(*) OVER (PARTITION BY team, report_month) AS agents_below
FROM (SELECT team, report_month, agent_key, avg(kc_quiz_score) AS quiz_score FROM performance_rows GROUP BY ALL)
WHERE quiz_score < 80
QUALIFY priority <= 3
