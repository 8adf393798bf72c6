WITH entries AS (
    SELECT channel_name, event_date, 0 AS cost, 1 / count(*) OVER (PARTITION BY conv_id) AS weight, revenue
    FROM merged_conversion c
    JOIN merged_session s ON s.user_id = c.user_id AND s.moment < c.moment
    UNION ALL
    SELECT channel_name, event_date, coalesce(cost, 0), 0, 0
    FROM merged_session
    LEFT JOIN merged_cost USING (session_id)
)
SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
FROM entries
GROUP BY ALL
