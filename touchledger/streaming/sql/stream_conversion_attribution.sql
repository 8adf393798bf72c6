SELECT conv_id, session_id, 1 / count(*) OVER (PARTITION BY conv_id) AS ihc
FROM delivered_conversion c
JOIN valid_time t ON date_text = conv_date AND time_text = conv_time
JOIN all_sessions s ON s.user_id = c.user_id AND s.moment < t.moment
