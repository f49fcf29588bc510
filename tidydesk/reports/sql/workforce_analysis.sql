SELECT team AS team_name, month, count(*) AS total_records,
    count(DISTINCT recorded_date)::INTEGER AS days_reported,
    (day(last_day(min(recorded_date))) - days_reported)::INTEGER AS days_missing,
    coalesce(sum(s.agents_scheduled) FILTER (s.agents_present IS NOT NULL), 0)::BIGINT AS agents_scheduled,
    coalesce(sum(s.agents_present) FILTER (s.agents_scheduled IS NOT NULL), 0)::BIGINT AS agents_present,
    count(*) FILTER (s.agents_present < s.agents_scheduled) AS short_records,
    avg(adherence_pct) AS measured_adherence, avg(shrinkage_pct) AS measured_shrinkage
FROM schedule_rows s
WHERE recorded_date IS NOT NULL
GROUP BY team, month
