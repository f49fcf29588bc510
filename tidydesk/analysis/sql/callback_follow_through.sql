SELECT team AS team_name, month, count(*) AS callbacks_due, count(wait) AS followed_up,
    100 * followed_up / callbacks_due AS follow_up_rate, avg(wait) / 3600 AS avg_wait_hours
FROM (
    SELECT team, month, (
        SELECT min(date_diff('second', c.start, later.start)) FROM contact_rows later
        WHERE later.person_id = c.person_id
            AND later.start > c.start AND later.start <= c.start + INTERVAL 48 HOURS) AS wait
    FROM contact_rows c
    WHERE start IS NOT NULL AND callback_flag = 'Yes')
GROUP BY team, month
