WITH days AS (
    SELECT recorded_date, count(*) AS n FROM prepared_rows WHERE recorded_date IS NOT NULL GROUP BY ALL
), spread AS (
    SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
        median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT handle_time_seconds AS x FROM prepared_rows)
), beyond AS (
    SELECT count(*) FILTER (handle_time_seconds NOT BETWEEN lower_fence AND upper_fence) AS outliers,
        100 * outliers / nullif(count(*), 0) AS outlier_pct
    FROM prepared_rows, spread
)
SELECT column_name, 'frequency' AS statistic, label, count(*)::DOUBLE AS value
FROM prepared_rows UNPIVOT (label FOR column_name IN (channel, country, shift, call_disposition, callback_flag))
GROUP BY ALL
UNION ALL (SELECT 'recorded_date', 'first', recorded_date::VARCHAR, n FROM days ORDER BY recorded_date LIMIT 1)
UNION ALL (SELECT 'recorded_date', 'last', recorded_date::VARCHAR, n FROM days ORDER BY recorded_date DESC LIMIT 1)
UNION ALL SELECT 'handle_time_seconds', statistic, '', value
FROM (SELECT COLUMNS(*)::DOUBLE FROM spread, beyond) UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(*)))
