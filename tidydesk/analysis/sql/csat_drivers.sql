WITH linked AS (
    SELECT csat_score, dsat_flag, call_disposition, c.channel, shift, business_domain,
        CASE WHEN hold_time_seconds >= 600 THEN '10+'
            ELSE coalesce(floor(hold_time_seconds / 60)::INTEGER::VARCHAR, 'unknown') END AS hold_minutes
    FROM survey_rows JOIN contact_rows c USING (contact_key)
)
SELECT factor, level, count(*) AS surveys, avg(csat_score) AS avg_csat, avg(if(dsat_flag = 'Yes', 100, 0)) AS dsat_rate,
    100 * avg(csat_score) / (SELECT nullif(avg(csat_score), 0) FROM linked) AS csat_index
FROM linked UNPIVOT (level FOR factor IN (call_disposition, channel, shift, business_domain, hold_minutes))
GROUP BY factor, level
