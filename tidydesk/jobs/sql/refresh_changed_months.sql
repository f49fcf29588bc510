WITH versions AS (
    SELECT *, coalesce(received_at >= TIMESTAMP '2026-04-01', false) AS is_recent,
        bool_or(is_recent) OVER (PARTITION BY contact_key) AS is_touched,
        rank() OVER (PARTITION BY contact_key ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1 AS in_new,
        NOT is_recent AND rank() OVER (
            PARTITION BY contact_key, is_recent ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1 AS in_old
    FROM cleaned_deliveries
)
SELECT coalesce(strftime(recorded_date, '%Y-%m'), 'undated') AS month,
    count(*) FILTER (in_old) AS rows_before, count(*) FILTER (in_new) AS rows_after,
    count(*) FILTER (in_new AND call_disposition = 'Resolved') AS resolved,
    avg(handle_time_seconds) FILTER (in_new) AS avg_aht, bool_or(is_touched) AS refreshed
FROM versions
WHERE is_complete AND (in_old OR in_new)
GROUP BY ALL
