SELECT 'interaction' AS table_name, lower(team_name) AS team_name, lower(manager_name) AS manager_name FROM interaction
UNION SELECT 'performance', lower(team_name), lower(manager_name) FROM performance
UNION SELECT 'schedule_adherence', lower(team_name), lower(manager_name) FROM schedule_adherence
