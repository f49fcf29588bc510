SELECT report_month AS month, count(*) AS row_count,
    avg(schedule_adherence_pct) AS measured_adherence, avg(resource_utilization_pct) AS measured_util,
    avg(nice_evaluation_score) AS measured_nice, avg(kc_quiz_score) AS measured_kc, avg(aht_seconds) AS measured_aht
FROM performance_rows
GROUP BY report_month
