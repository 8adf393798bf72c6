SELECT
    m.* EXCLUDE (moment),
    CASE
        WHEN session_id NOT IN (SELECT session_id FROM session_sources) THEN 'inserted'
        WHEN session_id IN (SELECT session_id FROM (FROM delivered_session EXCEPT FROM session_sources)) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged_session m
