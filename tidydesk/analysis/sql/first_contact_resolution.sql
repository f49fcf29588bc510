SELECT team AS team_name, month, count(*) AS contacts, count(*) FILTER (is_resolved) AS resolved,
    count(*) FILTER (is_repeated) AS repeated,
    count(*) FILTER (is_resolved AND NOT is_repeated) AS first_contact_resolved,
    100 * first_contact_resolved / contacts AS fcr_rate
FROM (
    SELECT team, month, call_disposition = 'Resolved' AS is_resolved, EXISTS (
        SELECT 1 FROM contact_rows later
        WHERE later.person_id = c.person_id AND later.business_domain = c.business_domain
            AND later.start > c.start AND later.start <= c.start + INTERVAL 168 HOURS) AS is_repeated
    FROM contact_rows c
    WHERE start IS NOT NULL)
GROUP BY team, month
