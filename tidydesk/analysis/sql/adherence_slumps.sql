WITH bad_days AS (
    SELECT team, recorded_date, avg(adherence_pct) AS adherence
    FROM schedule_rows
    WHERE recorded_date IS NOT NULL
    GROUP BY ALL
    HAVING adherence < 85
), marked AS (
    SELECT *, if(lag(recorded_date) OVER (PARTITION BY team ORDER BY recorded_date) = recorded_date - 1, 0, 1) AS opens
    FROM bad_days
)
SELECT team AS team_name, min(recorded_date) AS start_date, max(recorded_date) AS end_date, count(*)::INTEGER AS days,
    avg(adherence) AS avg_adherence, min(adherence) AS min_adherence
FROM (SELECT *, sum(opens) OVER (PARTITION BY team ORDER BY recorded_date) AS slump FROM marked)
GROUP BY team, slump
HAVING count(*) >= 3
