WITH recent AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY lookback_days, conv_id) AS weight
    FROM journey
    JOIN (VALUES (1), (7), (30)) AS lookbacks (lookback_days) ON lag_seconds <= lookback_days * 86400
)
SELECT lookback_days, channel_name, count(DISTINCT conv_id) AS journeys, sum(weight) AS ihc,
    sum(weight * revenue) AS ihc_revenue
FROM recent
GROUP BY ALL
