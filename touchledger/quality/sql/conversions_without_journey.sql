SELECT
    conv_id,
    user_id,
    revenue,
    CASE
        WHEN moment IS NULL THEN 'invalid_time'
        WHEN user_id NOT IN (SELECT user_id FROM all_sessions) THEN 'unknown_user'
        WHEN user_id NOT IN (SELECT user_id FROM all_sessions WHERE moment IS NOT NULL) THEN 'no_valid_session'
        ELSE 'no_earlier_session'
    END AS reason
FROM all_conversions
ANTI JOIN journey USING (conv_id)
