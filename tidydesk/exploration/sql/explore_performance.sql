SELECT 'employee_id' AS column_name, 'distinct' AS statistic, '' AS label,
    count(DISTINCT employee_id)::DOUBLE AS measured
FROM performance_rows
UNION ALL SELECT column_name, 'frequency', label, count(*)
FROM (SELECT team AS team_name, manager AS manager_name, report_month FROM performance_rows)
    UNPIVOT (label FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
UNION ALL SELECT column_name, statistic, '', value
FROM (
    SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
    FROM (SELECT COLUMNS('_pct$|_score$|^aht_seconds$')::DOUBLE FROM (SELECT 1) LEFT JOIN performance_rows ON true)
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
) UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE (column_name))))
