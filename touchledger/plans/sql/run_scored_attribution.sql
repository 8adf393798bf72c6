WITH
scored AS (
    SELECT *, 1 + (holder_engagement = 1)::INT + (closer_engagement = 1)::INT + (recency = 1)::INT AS points
    FROM journey
    WHERE n <= 200
),
entries AS (
    SELECT channel_name, event_date, 0 AS cost, points / sum(points) OVER (PARTITION BY conv_id) AS weight, revenue
    FROM scored
    UNION ALL
    SELECT channel_name, event_date, cost, 0, 0 FROM all_sessions
),
sums AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
    FROM entries
    GROUP BY ALL
)
SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas FROM sums
