WITH paths AS (
    SELECT conv_id, revenue, n, string_agg(channel_name, ' > ' ORDER BY first_step) AS channel_path
    FROM journey_channel
    GROUP BY ALL
)
SELECT
    channel_path,
    row_number() OVER (ORDER BY count(*) DESC, channel_path) AS place,
    count(*) AS journeys,
    sum(revenue) AS revenue,
    avg(n) AS mean_sessions
FROM paths
GROUP BY channel_path
