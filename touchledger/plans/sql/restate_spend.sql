SELECT
    channel_name,
    event_date AS date,
    count(*) FILTER (s.cost <> coalesce(m.cost, 0)) AS changed_sessions,
    sum(s.cost) AS old_cost,
    sum(coalesce(m.cost, 0)) AS new_cost
FROM all_sessions s
LEFT JOIN merged_cost m USING (session_id)
GROUP BY ALL
HAVING changed_sessions > 0
