-- The non-empty delivered lines with their fields, which are null for a badly quoted line.
SELECT *, CASE WHEN (',' || line_text) SIMILAR TO '(,("([^"]|"")*"|[^",]*))+' THEN
    [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] END AS fields
FROM csv_lines
WHERE line_text <> ''
