WITH points AS (
    SELECT 'handle_time' AS chart, 'all' AS group_name, handle_time_seconds AS x FROM prepared_rows
    UNION ALL SELECT 'csat_by_country', replace(country, 'United States', 'U.S.'), csat_score FROM survey_rows
    UNION ALL SELECT 'aht_by_team', team, aht_seconds FROM performance_rows
    UNION ALL SELECT 'evaluation_by_team', team, nice_evaluation_score FROM performance_rows
    UNION ALL SELECT 'adherence_by_team', team, adherence_pct FROM schedule_rows
    UNION ALL SELECT 'shrinkage_by_manager', manager, shrinkage_pct FROM schedule_rows
), boxes AS (
    SELECT chart, group_name, quantile_cont(x, [0.25, 0.5, 0.75]) AS q, 1.5 * (q[3] - q[1]) AS reach
    FROM points
    GROUP BY chart, group_name
)
SELECT chart, group_name, count(*) AS n, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
    min(x) FILTER (x >= q[1] - reach)::DOUBLE AS whisker_low, max(x) FILTER (x <= q[3] + reach)::DOUBLE AS whisker_high,
    count(*) FILTER (x NOT BETWEEN q[1] - reach AND q[3] + reach) AS outliers
FROM points JOIN boxes USING (chart, group_name)
WHERE x IS NOT NULL
GROUP BY chart, group_name, q
