WITH records AS (
    SELECT line_id, fields,
        [if(field SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', field, NULL) FOR field IN fields] AS numbers,
        CASE
            WHEN fields[11] SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(fields[11], '%Y-%m-%d')
            WHEN fields[11] SIMILAR TO '\d\d?-\d\d-\d{4}' THEN try_strptime(fields[11], '%d-%m-%Y')
            WHEN fields[11] SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(fields[11], '%m/%d/%Y')
            WHEN fields[11] SIMILAR TO '[A-Za-z]{3} \d\d \d{4}' THEN try_strptime(fields[11], '%b %d %Y') END AS parsed
    FROM csv_fields
    WHERE target_table = 'interaction' AND line_no > 1 AND len(fields) = 21
)
SELECT line_id, nullif(fields[1], '') AS interaction_id,
    try_cast(try_cast(numbers[6] AS DECIMAL(38, 0)) AS BIGINT) AS person_id,
    CASE WHEN year(parsed) >= 1 THEN parsed::DATE END AS interaction_date,
    try_cast(numbers[13] AS DECIMAL(10, 2)) AS handle_time_seconds,
    try_cast(numbers[14] AS DECIMAL(10, 2)) AS hold_time_seconds,
    try_cast(numbers[15] AS DECIMAL(10, 2)) AS wrap_time_seconds,
    (len([place FOR place IN [6, 11, 13, 14, 15] IF fields[place] <> '']) - list_count([person_id])
        - list_count([interaction_date])
        - list_count([handle_time_seconds, hold_time_seconds, wrap_time_seconds]))::INTEGER AS failed_values
FROM records
