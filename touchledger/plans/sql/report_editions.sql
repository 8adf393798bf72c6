WITH
editions (edition) AS (VALUES (0), (1), (2), (3), (4)),
arrivals AS (
    SELECT arrived_at, make_timestamp(epoch_us(arrived_at)) AS utc
    FROM (FROM session_feed UNION ALL BY NAME FROM cost_feed UNION ALL BY NAME FROM conversion_feed)
),
loaded AS (
    SELECT DISTINCT edition, arrived_at
    FROM editions
    JOIN arrivals ON edition >= CASE WHEN utc < '2025-04-04' THEN 1 WHEN utc >= '2025-04-08' THEN 2 ELSE 3 END
),
visits AS (
    SELECT DISTINCT ON (edition, session_id) *
    FROM (
        FROM editions, session_sources
        UNION ALL BY NAME FROM loaded JOIN (FROM session_feed WHERE COLUMNS(*) IS NOT NULL) USING (arrived_at)
    )
    LEFT JOIN valid_time ON date_text = event_date AND time_text = event_time
    ORDER BY delivery_id DESC NULLS LAST
),
prices AS (
    SELECT DISTINCT ON (edition, session_id) *
    FROM (FROM editions, session_costs UNION ALL BY NAME FROM loaded JOIN cost_feed USING (arrived_at))
    ORDER BY delivery_id DESC NULLS LAST
),
purchases AS (
    SELECT DISTINCT ON (edition, conv_id) *
    FROM (
        FROM editions, conversions
        UNION ALL BY NAME FROM loaded JOIN (FROM conversion_feed WHERE COLUMNS(*) IS NOT NULL) USING (arrived_at)
    )
    LEFT JOIN valid_time ON date_text = conv_date AND time_text = conv_time
    ORDER BY delivery_id DESC NULLS LAST
),
entries AS (
    SELECT s.edition, channel_name, event_date, 0 AS cost,
        1 / count(*) OVER (PARTITION BY s.edition, conv_id) AS weight, revenue
    FROM purchases c
    JOIN visits s ON s.edition = c.edition AND s.user_id = c.user_id AND s.moment < c.moment
    UNION ALL
    SELECT edition, channel_name, event_date, coalesce(cost, 0), 0, 0
    FROM visits
    LEFT JOIN prices USING (edition, session_id)
)
SELECT edition, channel_name, event_date AS date,
    sum(cost) AS cost, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
FROM entries
GROUP BY ALL
