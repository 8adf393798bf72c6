WITH
active AS (
    SELECT DISTINCT user_id
    FROM (FROM all_sessions UNION ALL BY NAME FROM all_conversions)
    WHERE moment >= epoch(TIMESTAMP '2025-02-01')
),
visits AS (SELECT *, user_id NOT IN (FROM active) AS is_purged FROM all_sessions),
purchases AS (SELECT *, user_id NOT IN (FROM active) AS is_purged FROM conversions),
entries AS (
    SELECT channel_name, event_date, is_purged, true AS is_session, cost, 0 AS ihc, 0 AS revenue FROM visits
    UNION ALL
    SELECT channel_name, event_date, visits.is_purged OR purchases.is_purged, false, 0, ihc, revenue
    FROM attribution_customer_journey
    JOIN visits USING (session_id)
    JOIN purchases USING (conv_id)
)
SELECT
    channel_name,
    event_date AS date,
    count(*) FILTER (is_session AND NOT is_purged) AS kept_sessions,
    count(*) FILTER (is_session AND is_purged) AS purged_sessions,
    sum(cost) AS cost,
    sum(ihc) AS ihc,
    sum(ihc * revenue) AS ihc_revenue,
    sum(if(is_purged, cost, 0)) AS archived_cost,
    sum(if(is_purged, ihc, 0)) AS archived_ihc,
    sum(if(is_purged, ihc * revenue, 0)) AS archived_revenue
FROM entries
GROUP BY ALL
