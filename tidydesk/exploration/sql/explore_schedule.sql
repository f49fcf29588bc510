WITH days AS (SELECT recorded_date, count(*) AS n FROM schedule_rows WHERE recorded_date IS NOT NULL GROUP BY ALL)
SELECT column_name, 'frequency' AS statistic, label, count(*)::DOUBLE AS measured
FROM (SELECT team AS team_name, manager AS manager_name FROM schedule_rows)
    UNPIVOT (label FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
UNION ALL (SELECT 'recorded_date', 'first', recorded_date::VARCHAR, n FROM days ORDER BY recorded_date LIMIT 1)
UNION ALL (SELECT 'recorded_date', 'last', recorded_date::VARCHAR, n FROM days ORDER BY recorded_date DESC LIMIT 1)
UNION ALL SELECT 'adherence_pct', 'benchmark_gap', month, avg(adherence_pct) - 85
FROM schedule_rows WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT column_name, statistic, '', value
FROM (
    SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
    FROM (SELECT COLUMNS('_hours$|_pct$|^agents_')::DOUBLE FROM (SELECT 1) LEFT JOIN schedule_rows ON true)
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
) UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE (column_name))))
