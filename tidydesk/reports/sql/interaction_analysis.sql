SELECT dimension, member, count(*) AS interactions,
    100 * count(*) / (SELECT count(*) FROM interaction_rows) AS share_pct,
    avg(handle_time_seconds) AS avg_handle_seconds, avg(if(callback_flag = 'Yes', 100, 0)) AS callback_rate
FROM (SELECT *, call_disposition AS disposition FROM interaction_rows)
    UNPIVOT (member FOR dimension IN (team, disposition, shift, channel))
GROUP BY dimension, member
