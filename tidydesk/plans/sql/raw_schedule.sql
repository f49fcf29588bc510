SELECT schedule_date, team_name, manager_name,
    if(isfinite(COLUMNS('_hours$|_pct$|^agents_')), COLUMNS('_hours$|_pct$|^agents_'), NULL)
FROM schedule_adherence
