SELECT channel_name, event_date AS date, sum(cost) AS cost FROM all_sessions GROUP BY ALL
