-- Every month text of the agent scores, with the layout whose shape it has and its first day.
SELECT text, layout, CASE WHEN year(parsed) >= 1 THEN parsed::DATE END AS day
FROM (
    SELECT text, layout, CASE layout
        WHEN 'yyyy-MM' THEN try_strptime(text, '%Y-%m')
        WHEN 'MM-yyyy' THEN try_strptime(text, '%m-%Y')
        WHEN 'MMM yyyy' THEN try_strptime(text, '%b %Y') END AS parsed
    FROM (
        SELECT DISTINCT report_month AS text, CASE
            WHEN text SIMILAR TO '\d{4}-\d\d' THEN 'yyyy-MM'
            WHEN text SIMILAR TO '\d\d-\d{4}' THEN 'MM-yyyy'
            WHEN text SIMILAR TO '[A-Za-z]{3} \d{4}' THEN 'MMM yyyy' END AS layout
        FROM performance))
