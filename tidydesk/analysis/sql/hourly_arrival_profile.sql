WITH used AS (
    SELECT *, isodow(start)::INTEGER AS weekday, hour(start)::INTEGER AS hour,
        count(*) OVER (PARTITION BY channel, date_trunc('hour', start)) AS that_hour
    FROM contact_rows
    WHERE start IS NOT NULL
), calendar AS (
    SELECT isodow(day) AS weekday, count(*) AS days
    FROM (SELECT unnest(generate_series(min(recorded_date), max(recorded_date), INTERVAL 1 DAY)) AS day FROM used)
    GROUP BY ALL
)
SELECT channel, used.weekday, hour, count(*) AS contacts, count(*) / max(days) AS avg_per_day,
    max(that_hour) AS max_per_day, avg(if(call_disposition = 'Abandoned', 100, 0)) AS abandonment_rate,
    avg(hold_time_seconds) AS avg_hold_seconds
FROM used JOIN calendar ON calendar.weekday = used.weekday
GROUP BY channel, used.weekday, hour
