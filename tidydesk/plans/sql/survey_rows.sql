SELECT * FROM survey_answers QUALIFY row_number() OVER (PARTITION BY lower(survey_id) ORDER BY written_id) = 1
