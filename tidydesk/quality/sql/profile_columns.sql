WITH cells AS (
    SELECT 'interaction' AS table_name, *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM raw_interactions)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'performance', *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM raw_performance)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'survey_report', *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM raw_surveys)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'schedule_adherence', *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM raw_schedule)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name, column_name, cell.kind = 'VARCHAR' AS is_text,
        if(is_text, cell.text, NULL) AS text, if(is_text, NULL, try_cast(cell.text AS DOUBLE)) AS number
    FROM cells
)
SELECT table_name, column_name, if(is_text, 'string', 'double') AS data_type,
    count(*) AS row_count,
    count(*) - count(text) - count(number) AS null_count,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
    if(is_text, count(*) - count(nullif(trim(text, ' '), '')), NULL) AS blank_count,
    if(is_text, count(*) FILTER (text LIKE ' %' OR text LIKE '% '), NULL) AS padded_count,
    max(length(text))::INTEGER AS max_length,
    min(number) AS min_value,
    max(number) AS max_value,
    100 * sum(null_count) OVER same_table / sum(row_count) OVER same_table AS table_null_pct
FROM typed
GROUP BY table_name, column_name, is_text
WINDOW same_table AS (PARTITION BY table_name)
