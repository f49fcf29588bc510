WITH layouts AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS names,
        list(data_type = 'DOUBLE' ORDER BY ordinal_position) AS numeric_places
    FROM information_schema.columns
    WHERE table_name IN ('interaction', 'performance', 'survey_report', 'schedule_adherence')
    GROUP BY table_name
), records AS (
    SELECT *, len(fields) = len(names) AND list_bool_and([
        NOT numeric_places[place] OR fields[place] SIMILAR TO '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?'
        FOR place IN generate_series(1, len(names))]) AS is_loaded
    FROM layouts LEFT JOIN csv_fields ON target_table = table_name AND line_no > 1
), cells AS (
    SELECT table_name, line_id, is_loaded, names[place] AS column_name, numeric_places[place] AS is_numeric,
        if(is_loaded, nullif(fields[place], ''), NULL) AS field
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM records)
)
SELECT table_name, column_name, count(*) FILTER (is_loaded) AS loaded_rows,
    count(line_id) - loaded_rows AS rejected_rows, loaded_rows - count(text) - count(number) AS null_count,
    sum(length(text))::BIGINT AS total_chars, sum(number) AS total_value
FROM (
    SELECT *, if(is_numeric, NULL, field) AS text,
        if(is_numeric AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) AS number
    FROM cells)
GROUP BY table_name, column_name
