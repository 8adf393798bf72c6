WITH weighted AS (
    SELECT *, CASE WHEN n <= 2 THEN 1 / n WHEN step_no IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END AS weight FROM journey
)
SELECT channel_name, event_date AS date, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
FROM weighted
GROUP BY ALL
