SELECT month, count(*) AS total_interactions, avg(handle_time_seconds) AS avg_aht,
    avg(hold_time_seconds) AS avg_hold, avg(wrap_time_seconds) AS avg_wrap,
    CASE WHEN month IS NOT NULL THEN
        round(10000 * (count(*) - lag(count(*)) OVER in_order) / lag(count(*)) OVER in_order) / 100 END AS mom_growth
FROM interaction_rows
GROUP BY month
WINDOW in_order AS (ORDER BY month NULLS LAST)
