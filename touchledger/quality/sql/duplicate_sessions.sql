SELECT session_id, min(session_id) OVER alike AS kept_session_id, count(*) OVER alike AS group_size, cost
FROM all_sessions
WINDOW alike AS (PARTITION BY user_id, event_date, event_time, channel_name)
QUALIFY session_id <> kept_session_id
