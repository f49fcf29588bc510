WITH headers AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS position,
        unnest(fields) AS raw_name
    FROM csv_fields
    WHERE line_no = 1
), counted AS (
    SELECT h.file_name, position, raw_name,
        replace(replace(lower(trim(raw_name, ' ')), ' ', '_'), '%', 'pct') AS column_name,
        count(*) FILTER (fields[position] <> '') AS value_count,
        count(*) FILTER (fields[position] SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS numeric_count
    FROM headers h LEFT JOIN csv_fields f ON f.file_name = h.file_name AND line_no > 1 AND len(fields) = width
    GROUP BY ALL
)
SELECT file_name, position, raw_name, column_name,
    count(*) OVER (PARTITION BY file_name, column_name) > 1 AS name_collides, value_count, numeric_count,
    if(value_count > 0 AND value_count = numeric_count, 'double', 'string') AS inferred_type
FROM counted
