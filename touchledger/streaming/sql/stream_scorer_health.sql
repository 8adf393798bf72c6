SELECT
    time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(received_at))) - to_minutes(minutes_back) AS window_start,
    count(*) AS attempts,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status IN (429, 500, 502, 503, 504)) AS transient_errors,
    count(*) FILTER (http_status >= 400) - transient_errors AS other_errors
FROM reply, (VALUES (0), (15), (30), (45)) AS windows (minutes_back)
GROUP BY window_start
