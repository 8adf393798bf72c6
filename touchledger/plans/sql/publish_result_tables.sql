WITH
rerun AS (SELECT conv_id, session_id, 1 / n AS ihc FROM journey WHERE conv_date >= '2025-03-01'),
weights AS (FROM rerun UNION ALL FROM attribution_customer_journey ANTI JOIN rerun USING (conv_id)),
entries AS (
    SELECT channel_name, event_date, 0 AS cost, ihc, revenue
    FROM weights
    JOIN session_sources USING (session_id)
    JOIN conversions USING (conv_id)
    UNION ALL
    SELECT channel_name, event_date, cost, 0, 0 FROM all_sessions
)
SELECT 'channel_reporting' AS table_name, NULL AS conv_id, NULL AS session_id, channel_name, event_date AS date,
    sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
FROM entries
GROUP BY channel_name, event_date
UNION ALL
SELECT 'attribution_customer_journey', conv_id, session_id, NULL, NULL, NULL, ihc, NULL FROM weights
