-- The raw interactions followed by the feed, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(person_id), person_id, NULL) AS person_id,
    if(isfinite(handle_time_seconds), handle_time_seconds, NULL) AS handle_time_seconds,
    if(isfinite(hold_time_seconds), hold_time_seconds, NULL) AS hold_time_seconds,
    if(isfinite(wrap_time_seconds), wrap_time_seconds, NULL) AS wrap_time_seconds)
FROM (SELECT * FROM interaction UNION ALL BY NAME SELECT * FROM interaction_feed)
