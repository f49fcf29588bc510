WITH mentions AS (
    SELECT lower(trim(employee_id, ' ')) AS agent_id, day, count(*) AS n, array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(trim(team_name, ' '), '\pL+|\PL')], '') AS team
    FROM performance JOIN readable_months ON text = report_month
    WHERE trim(employee_id, ' ') <> '' AND trim(team_name, ' ') <> '' AND day IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT agent_id, day, first(team ORDER BY n DESC, team) AS team_name FROM mentions GROUP BY agent_id, day
)
SELECT agent_id, team_name, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY agent_id ORDER BY min(day)) AS valid_to, count(*) AS months_reported
FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY day)
        - row_number() OVER (PARTITION BY agent_id, team_name ORDER BY day) AS spell
    FROM months)
GROUP BY agent_id, team_name, spell
