SELECT count(*) AS total_interactions,
    round(avg(handle_time_seconds)) AS avg_handle_seconds,
    round(avg(handle_time_seconds) / 60, 1) AS avg_handle_minutes,
    round(avg(hold_time_seconds)) AS avg_hold_seconds, round(avg(hold_time_seconds) / 60, 1) AS avg_hold_minutes,
    round(avg(wrap_time_seconds)) AS avg_wrap_seconds, round(avg(wrap_time_seconds) / 60, 1) AS avg_wrap_minutes,
    round(avg(if(call_disposition = 'Abandoned', 10000, 0))) / 100 AS abandonment_rate,
    round(avg(if(call_disposition = 'Escalated', 10000, 0))) / 100 AS escalation_rate,
    round(avg(if(call_disposition = 'Resolved', 10000, 0))) / 100 AS resolution_rate,
    round(avg(if(call_disposition = 'Transferred', 10000, 0))) / 100 AS transfer_rate,
    round(avg(if(callback_flag = 'Yes', 10000, 0))) / 100 AS callback_rate
FROM interaction_rows
