WITH deliveries AS (
    SELECT DISTINCT delivery_id, channel_name, moment, epoch_us(arrived_at) > (moment + 86400) * 1000000 AS is_late
    FROM session_feed
    JOIN valid_time ON date_text = event_date AND time_text = event_time
    WHERE channel_name IS NOT NULL
)
SELECT channel_name, date_trunc('hour', make_timestamp(moment * 1000000)) AS hour_start,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
FROM deliveries
GROUP BY ALL
