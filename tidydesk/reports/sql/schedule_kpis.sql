SELECT avg(adherence_pct) AS measured_adherence_pct, avg(shrinkage_pct) AS measured_shrinkage_pct,
    avg(absenteeism) AS measured_absenteeism_rate, avg(utilization) AS measured_utilization_pct
FROM schedule_rows
