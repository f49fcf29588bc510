WITH days AS (SELECT recorded_date, count(*) AS n FROM survey_rows WHERE recorded_date IS NOT NULL GROUP BY ALL)
SELECT column_name, 'frequency' AS statistic, label, count(*)::DOUBLE AS value
FROM (
    SELECT channel, replace(country, 'United States', 'U.S.') AS country, dsat_flag, csat_score::VARCHAR AS csat_score
    FROM survey_rows
) UNPIVOT (label FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
UNION ALL (SELECT 'recorded_date', 'first', recorded_date::VARCHAR, n FROM days ORDER BY recorded_date LIMIT 1)
UNION ALL (SELECT 'recorded_date', 'last', recorded_date::VARCHAR, n FROM days ORDER BY recorded_date DESC LIMIT 1)
UNION ALL SELECT 'csat_score', statistic, '', value
FROM (
    SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
        median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
    FROM (SELECT csat_score::DOUBLE AS x FROM survey_rows)
) UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(*)))
