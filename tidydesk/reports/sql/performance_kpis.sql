SELECT avg(COLUMNS('^(.*_pct|.*_score|aht_seconds)$')) AS "measured_\1" FROM performance_rows
