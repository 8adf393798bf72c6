WITH
masses AS (
    SELECT *, pow(2, (min(lag_seconds) OVER (PARTITION BY conv_id) - lag_seconds) / 604800) AS mass FROM journey
),
weighted AS (SELECT *, mass / sum(mass) OVER (PARTITION BY conv_id) AS weight FROM masses)
SELECT channel_name, event_date AS date, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
FROM weighted
GROUP BY ALL
