-- Values are counted in thousandths, so that the bin arithmetic is exact.
WITH points AS (
    SELECT measure, if(measure = 'handle_time_seconds', 50, 20) AS bins, (x * 1000)::BIGINT AS x
    FROM (
        SELECT 'handle_time_seconds' AS measure, handle_time_seconds AS x FROM prepared_rows WHERE x IS NOT NULL
        UNION ALL SELECT measure, x FROM performance_rows UNPIVOT (x FOR measure IN (COLUMNS('_pct$|_score$')))
        UNION ALL SELECT measure, x FROM schedule_rows UNPIVOT (x FOR measure IN (adherence_pct, shrinkage_pct)))
), edges AS (
    SELECT measure, bins, min(x) - if(min(x) = max(x), 500, 0) AS low,
        if(min(x) = max(x), 1000, max(x) - min(x)) AS width, avg(x) / 1000 AS mean_value,
        unnest(generate_series(1, bins))::INTEGER AS bin
    FROM points
    GROUP BY measure, bins
)
SELECT e.measure, bin, (low + width * (bin - 1) / e.bins) / 1000 AS lower_edge,
    (low + width * bin / e.bins) / 1000 AS upper_edge, count(x) AS row_count, mean_value
FROM edges e LEFT JOIN points p ON p.measure = e.measure AND bin = least((x - low) * e.bins // width + 1, e.bins)
GROUP BY ALL
