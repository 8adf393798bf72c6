SELECT channel_name, event_date AS date, count(*) AS sessions, count(cost) AS costed_sessions,
    coalesce(sum(cost), 0) AS cost
FROM delivered_session
LEFT JOIN delivered_cost USING (session_id)
GROUP BY ALL
