SELECT recorded_date, team_name, column_name,
    if(delivered < 0 AND -delivered < CASE WHEN column_name LIKE '%pct' THEN 1e3 WHEN column_name LIKE '%hours' THEN 1e8
        ELSE 2 ** 63 END, 'negative', 'missing') AS reason,
    coalesce([word FOR word IN ['ALPHA', 'BETA', 'GAMMA', 'DELTA'] IF contains(upper(raw.team_name), word)][1],
        'OTHER') AS band
FROM (
    SELECT *, (to_json(raw) ->> column_name)::DOUBLE AS delivered
    FROM schedule_rows UNPIVOT INCLUDE NULLS (kept FOR column_name IN (COLUMNS('_hours$|_pct$|^agents_'))))
WHERE kept IS NULL
