WITH spellings AS (
    SELECT 'interaction' AS table_name, column_name, raw_value
    FROM interaction UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (country, channel, call_disposition, callback_flag, shift))
    UNION ALL SELECT 'survey_report', column_name, raw_value
    FROM survey_report UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (country, channel, dsat_flag))
), listed(applies_to, standard, words) AS (
    VALUES ('%channel', 'Chat', ['chat']), ('%channel', 'Call', ['call']),
        ('interaction.country', 'U.S.', ['us', 'usa', 'u.s.', 'united states']),
        ('interaction.country', 'Canada', ['canada', 'can']),
        ('survey_report.country', 'United States', ['us', 'usa', 'u.s.', 'u.s.a', 'united states']),
        ('survey_report.country', 'Canada', ['canada', 'can', 'ca']),
        ('%shift', 'Morning', ['morning']), ('%shift', 'Afternoon', ['afternoon']), ('%shift', 'Night', ['night']),
        ('%disposition', 'Abandoned', ['abandoned']), ('%disposition', 'Resolved', ['resolved']),
        ('%disposition', 'Escalated', ['escalated']), ('%disposition', 'Transferred', ['transferred']),
        ('%disposition', 'Appreciation', ['follow-up required']),
        ('%disposition', 'Follow-Up', ['follow-up', 'follow up']),
        ('%disposition', 'Voicemail', ['voicemail', 'voice mail']),
        ('%callback_flag', 'Yes', ['yes', 'y', '1', 'true']), ('%callback_flag', 'No', ['no', 'n', '0', 'false']),
        ('%dsat_flag', 'Yes', ['yes'])
)
SELECT table_name, column_name, raw_value,
    coalesce(standard, MAP {
        'channel': 'Portal', 'country': 'Other', 'shift': 'Evening', 'call_disposition': 'Follow-Up',
        'callback_flag': 'Yes', 'dsat_flag': 'No'}[column_name]) AS label,
    standard IS NULL AS is_default, count(*) AS row_count
FROM spellings
LEFT JOIN listed ON table_name || '.' || column_name LIKE applies_to
    AND list_contains(words, lower(trim(raw_value, ' ')))
GROUP BY ALL
