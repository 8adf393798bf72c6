WITH moves AS (
    SELECT user_id, lag(channel_name) OVER visits AS from_channel, channel_name AS to_channel,
        moment - lag(moment) OVER visits AS gap
    FROM all_sessions
    WHERE moment IS NOT NULL
    WINDOW visits AS (PARTITION BY user_id ORDER BY moment, session_id)
)
SELECT
    from_channel,
    to_channel,
    count(*) AS transitions,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS probability,
    quantile_disc(gap, 0.5) AS median_gap_seconds
FROM moves
WHERE from_channel IS NOT NULL
GROUP BY from_channel, to_channel
