WITH
terms AS (
    SELECT channel_name, event_date, 0 AS cost, revenue / n AS term, lag_seconds FROM journey
    UNION ALL
    SELECT channel_name, event_date, cost, 0, 0 FROM all_sessions
),
sums AS (
    SELECT
        channel_name,
        event_date AS date,
        sum(cost) AS cost,
        sum(term) FILTER (lag_seconds <= 86400) AS revenue_1d,
        sum(term) FILTER (lag_seconds <= 7 * 86400) AS revenue_7d,
        sum(term) FILTER (lag_seconds <= 30 * 86400) AS revenue_30d,
        sum(term) AS ihc_revenue
    FROM terms
    GROUP BY ALL
)
SELECT *, revenue_7d / nullif(cost, 0) AS roas_7d, ihc_revenue / nullif(cost, 0) AS roas FROM sums
