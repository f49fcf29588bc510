SELECT month, count(*) AS total_records, avg(adherence_pct) AS measured_adherence,
    avg(shrinkage_pct) AS measured_shrinkage, avg(absenteeism) AS measured_absenteeism
FROM schedule_rows
GROUP BY month
