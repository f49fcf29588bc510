SELECT g.channel, forecast_date, count(*) FILTER (recorded_date = forecast_date) AS actual,
    count(*) FILTER (DATE '2026-04-02' - recorded_date BETWEEN 0 AND 27) / 28 AS baseline
FROM (
    SELECT unnest(['Call', 'Chat', 'Portal']) AS channel, DATE '2026-04-03' + range::INTEGER AS forecast_date
    FROM range(28)) g
LEFT JOIN contact_rows c ON c.channel = g.channel
GROUP BY g.channel, forecast_date
