-- Every date text of the tables, with the layout whose shape it has and the day that it names.
SELECT text, layout, CASE WHEN year(parsed) >= 1 THEN parsed::DATE END AS day
FROM (
    SELECT text, layout, CASE layout
        WHEN 'yyyy-MM-dd' THEN try_strptime(text, '%Y-%m-%d')
        WHEN 'd-MM-yyyy' THEN try_strptime(text, '%d-%m-%Y')
        WHEN 'MM/dd/yyyy' THEN try_strptime(text, '%m/%d/%Y')
        WHEN 'MMM dd yyyy' THEN try_strptime(text, '%b %d %Y') END AS parsed
    FROM (
        SELECT text, CASE
            WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'yyyy-MM-dd'
            WHEN text SIMILAR TO '\d\d?-\d\d-\d{4}' THEN 'd-MM-yyyy'
            WHEN text SIMILAR TO '\d\d/\d\d/\d{4}' THEN 'MM/dd/yyyy'
            WHEN text SIMILAR TO '[A-Za-z]{3} \d\d \d{4}' THEN 'MMM dd yyyy' END AS layout
        FROM (
            SELECT interaction_date AS text FROM raw_deliveries
            UNION SELECT survey_date FROM survey_report
            UNION SELECT schedule_date FROM schedule_adherence)))
