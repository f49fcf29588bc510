SELECT team AS team_name, recorded_date, coalesce(entries, 0) AS schedule_rows, coalesce(handled, 0) AS contacts,
    coalesce(lost, 0) AS abandoned, coalesce(seconds, 0) / 3600 AS work_hours, staffed_hours,
    100 * work_hours / nullif(staffed_hours, 0) AS occupancy_pct
FROM (
    SELECT team, recorded_date, count(*) AS entries, avg(agents_present::DOUBLE * actual_hours) AS staffed_hours
    FROM schedule_rows WHERE recorded_date IS NOT NULL GROUP BY ALL
) FULL JOIN (
    SELECT team, recorded_date, count(*) AS handled, count(*) FILTER (call_disposition = 'Abandoned') AS lost,
        sum(real_seconds) AS seconds
    FROM contact_rows WHERE recorded_date IS NOT NULL GROUP BY ALL
) USING (team, recorded_date)
