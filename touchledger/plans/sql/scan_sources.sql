SELECT 'session_sources' AS table_name, session_id AS id, user_id, event_date AS date_text, event_time AS time_text,
    channel_name, holder_engagement, closer_engagement, impression_interaction
FROM session_sources
UNION ALL BY NAME
SELECT 'session_costs' AS table_name, session_id AS id, cost AS amount FROM session_costs
UNION ALL BY NAME
SELECT 'conversions' AS table_name, conv_id AS id, user_id, conv_date AS date_text, conv_time AS time_text,
    revenue AS amount
FROM conversions
