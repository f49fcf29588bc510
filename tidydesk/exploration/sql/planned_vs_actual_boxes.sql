WITH points AS (
    SELECT 'hours' AS pair, measure, value::DECIMAL(28, 6) AS x
    FROM (SELECT * FROM schedule_rows WHERE scheduled_hours IS NOT NULL AND actual_hours IS NOT NULL)
        UNPIVOT (value FOR measure IN (scheduled_hours, actual_hours))
    UNION ALL SELECT 'agents', measure, value::DECIMAL(28, 6)
    FROM (SELECT * FROM schedule_rows WHERE agents_scheduled IS NOT NULL AND agents_present IS NOT NULL)
        UNPIVOT (value FOR measure IN (agents_scheduled, agents_present))
), boxes AS (
    SELECT measure, quantile_cont(x, [0.25, 0.5, 0.75]) AS q, 1.5 * (q[3] - q[1]) AS reach FROM points GROUP BY measure
)
SELECT pair, measure, count(*) AS n, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
    min(x) FILTER (x >= q[1] - reach)::DOUBLE AS whisker_low, max(x) FILTER (x <= q[3] + reach)::DOUBLE AS whisker_high,
    count(*) FILTER (x NOT BETWEEN q[1] - reach AND q[3] + reach) AS outliers
FROM points JOIN boxes USING (measure)
GROUP BY pair, measure, q
