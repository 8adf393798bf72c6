WITH times AS (
    SELECT 'session' AS kind, session_id AS id, event_date AS date_text, event_time AS time_text, real_day, moment
    FROM all_sessions
    UNION ALL
    SELECT 'conversion', conv_id, conv_date, conv_time, real_day, moment FROM all_conversions
)
SELECT
    kind,
    id,
    date_text,
    time_text,
    CASE
        WHEN real_day IS NULL THEN 'bad_date'
        WHEN moment IS NULL THEN 'bad_time'
        WHEN real_day < DATE '2020-01-01' THEN 'too_early'
        WHEN real_day >= DATE '2025-05-01' THEN 'too_late'
    END AS reason
FROM times
WHERE reason IS NOT NULL
