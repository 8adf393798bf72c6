SELECT DISTINCT ON (conv_id)
    conv_id, session_id, channel_name, cost > 0 AND impression_interaction <> 1 AS is_paid_click, lag_seconds, revenue
FROM journey
ORDER BY is_paid_click DESC, recency
