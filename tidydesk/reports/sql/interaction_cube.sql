SELECT coalesce(period, 'All') AS month, coalesce(r.country, 'All') AS country,
    coalesce(r.channel, 'All') AS channel, coalesce(r.shift, 'All') AS shift,
    count(*) AS interactions, count(DISTINCT agent_key) AS agents,
    count(handle_time_seconds) AS handle_count, sum(handle_time_seconds)::DECIMAL(20, 2) AS handle_seconds,
    count(*) FILTER (call_disposition = 'Resolved') AS resolved,
    count(*) FILTER (call_disposition = 'Escalated') AS escalated,
    count(*) FILTER (call_disposition = 'Transferred') AS transferred,
    count(*) FILTER (call_disposition = 'Abandoned') AS abandoned,
    count(*) FILTER (callback_flag = 'Yes') AS callbacks
FROM (SELECT *, coalesce(month, 'undated') AS period FROM interaction_rows) r
GROUP BY CUBE (period, r.country, r.channel, r.shift)
HAVING count(*) > 0
