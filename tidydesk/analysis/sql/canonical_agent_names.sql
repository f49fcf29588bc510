-- DuckDB counts edits in bytes, so each pair of names is first recoded to one byte per character.
WITH spellings AS (
    SELECT lower(trim(agent_id, ' ')) AS agent_id, count(*) AS row_count,
        array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
            trim(agent_first_name, ' ') || ' ' || trim(agent_last_name, ' '), '\pL+|\PL')], '') AS spelling
    FROM interaction
    WHERE trim(agent_id, ' ') <> '' AND trim(agent_first_name, ' ') <> '' AND trim(agent_last_name, ' ') <> ''
    GROUP BY ALL
), paired AS (
    SELECT *, first(spelling) OVER (PARTITION BY agent_id ORDER BY row_count DESC, spelling) AS canonical_name
    FROM spellings
)
SELECT agent_id, spelling, row_count, canonical_name,
    levenshtein(translate(spelling, letters, codes), translate(canonical_name, letters, codes))::INTEGER
        AS edit_distance
FROM (
    SELECT *, array_to_string(list_distinct(string_split(spelling || canonical_name, '')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS codes
    FROM paired)
