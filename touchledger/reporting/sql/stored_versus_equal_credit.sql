WITH weights AS (
    SELECT channel_name, revenue, ihc AS stored, 0 AS equal FROM stored_weight SEMI JOIN journey USING (conv_id)
    UNION ALL
    SELECT channel_name, revenue, 0, 1 / n FROM journey SEMI JOIN stored_weight USING (conv_id)
)
SELECT channel_name, sum(stored) AS stored_ihc, sum(equal) AS equal_ihc, sum(stored * revenue) AS stored_revenue,
    sum(equal * revenue) AS equal_revenue
FROM weights
GROUP BY ALL
