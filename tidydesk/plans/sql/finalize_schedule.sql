SELECT recorded_date, team_name, manager_name, absenteeism AS measured_absenteeism, utilization AS measured_utilization
FROM schedule_rows
