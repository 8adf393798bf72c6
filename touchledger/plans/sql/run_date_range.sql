WITH
rerun AS (SELECT * FROM journey WHERE conv_date >= '2025-03-01' AND conv_date < '2025-03-15'),
entries AS (
    SELECT channel_name, event_date, 0 AS cost, 1 / n AS weight, revenue FROM rerun
    UNION ALL
    SELECT channel_name, event_date, 0, ihc, revenue FROM stored_weight ANTI JOIN rerun USING (conv_id)
    UNION ALL
    SELECT channel_name, event_date, cost, 0, 0 FROM all_sessions
),
sums AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
    FROM entries
    GROUP BY ALL
)
SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas FROM sums
