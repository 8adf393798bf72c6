WITH
gaps AS (
    SELECT user_id, channel_name, moment,
        moment - lag(moment) OVER (PARTITION BY user_id, channel_name ORDER BY moment) AS gap
    FROM all_sessions
    WHERE moment IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id, channel_name ORDER BY moment) AS burst FROM gaps
)
SELECT user_id, channel_name, make_timestamp(min(moment) * 1000000) AS first_at,
    make_timestamp(max(moment) * 1000000) AS last_at, count(*) AS sessions
FROM numbered
GROUP BY user_id, channel_name, burst
HAVING count(*) >= 3
