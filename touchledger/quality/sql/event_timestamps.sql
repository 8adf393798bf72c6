SELECT 'session' AS kind, session_id AS id, event_date || ' ' || event_time AS raw_text,
    make_timestamp(moment * 1000000) AS moment
FROM all_sessions
UNION ALL
SELECT 'conversion', conv_id, conv_date || ' ' || conv_time, make_timestamp(moment * 1000000) FROM all_conversions
