SELECT split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name, value
FROM (
    SELECT count(*) AS "rows *",
        count(*) - count(COLUMNS('^(.*_id|csat_score|survey_date|country)$')) AS "nulls \1",
        count(DISTINCT [lower(COLUMNS('^(survey_date|dsat_flag|channel|country)$'))]) AS "distinct \1",
        count(DISTINCT [employee_id]) AS "distinct employee_id",
        count(DISTINCT lower(survey_id)) FILTER (copies > 1) AS "duplicate_keys survey_id",
        min(csat_score) AS "min csat_score",
        max(csat_score) AS "max csat_score"
    FROM (SELECT *, count(*) OVER (PARTITION BY lower(survey_id)) AS copies FROM raw_surveys)
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
