WITH RECURSIVE
visited AS (SELECT channel_name, count(*) AS sessions FROM all_sessions WHERE moment IS NOT NULL GROUP BY ALL),
estimate AS (
    SELECT 0 AS iteration, channel_name, sessions, 1::DOUBLE AS rate, 0::DOUBLE AS ihc, 0::DOUBLE AS ihc_revenue
    FROM visited
    UNION ALL
    SELECT iteration + 1, channel_name, sessions, sum(weight) / sessions, sum(weight), sum(weight * revenue)
    FROM (
        SELECT *, touches * rate / sum(touches * rate) OVER (PARTITION BY conv_id) AS weight
        FROM journey_channel
        JOIN estimate USING (channel_name)
        WHERE iteration < 10
    )
    GROUP BY iteration, channel_name, sessions
)
SELECT v.channel_name, v.sessions, coalesce(rate, 0) AS rate, coalesce(ihc, 0) AS ihc,
    coalesce(ihc_revenue, 0) AS ihc_revenue
FROM visited v
LEFT JOIN estimate e ON e.channel_name = v.channel_name AND iteration = 10
