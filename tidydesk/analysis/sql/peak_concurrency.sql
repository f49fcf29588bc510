WITH spans AS (
    SELECT channel, recorded_date, start, start + to_milliseconds((real_seconds * 1000)::BIGINT) AS finish
    FROM contact_rows
    WHERE start IS NOT NULL AND real_seconds IS NOT NULL
), instants AS (
    SELECT i.channel, i.recorded_date, i.start, i.starts, count(*) AS open
    FROM (SELECT channel, recorded_date, start, count(*) AS starts FROM spans GROUP BY ALL) i
    JOIN spans s ON s.channel = i.channel AND s.start <= i.start AND i.start < s.finish
    GROUP BY ALL
)
SELECT channel, recorded_date, sum(starts)::BIGINT AS contacts, max(open) AS peak_open,
    strftime(first(start ORDER BY open DESC, start), '%H:%M:%S') AS peak_time
FROM instants
GROUP BY channel, recorded_date
