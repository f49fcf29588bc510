SELECT recorded_date, team AS team_name, 'hours' AS pair, measure, value::DECIMAL(22, 2) AS value
FROM (SELECT * FROM schedule_rows WHERE scheduled_hours IS NOT NULL AND actual_hours IS NOT NULL)
    UNPIVOT (value FOR measure IN (scheduled_hours, actual_hours))
UNION ALL SELECT recorded_date, team, 'agents', measure, value::DECIMAL(22, 2)
FROM (SELECT * FROM schedule_rows WHERE agents_scheduled IS NOT NULL AND agents_present IS NOT NULL)
    UNPIVOT (value FOR measure IN (agents_scheduled, agents_present))
