SELECT employee_id, report_month, column_name,
    CASE WHEN delivered IS NULL OR abs(delivered) >= 1e8 THEN 'missing' WHEN delivered < 0 THEN 'negative'
        ELSE 'sentinel' END AS reason,
    coalesce([word FOR word IN ['ALPHA', 'BETA', 'GAMMA', 'DELTA'] IF contains(upper(raw.team_name), word)][1],
        'OTHER') AS band
FROM (
    SELECT *, (to_json(raw) ->> column_name)::DOUBLE AS delivered
    FROM performance_rows UNPIVOT INCLUDE NULLS (kept FOR column_name IN (COLUMNS('_(pct|score|seconds)$'))))
WHERE kept IS NULL
