WITH attributed AS (
    SELECT
        n,
        j.revenue,
        CASE
            WHEN moment < epoch(TIMESTAMP '2025-02-01') THEN 1
            WHEN moment < epoch(TIMESTAMP '2025-02-15 12:00:00') THEN 2
            WHEN moment < epoch(TIMESTAMP '2025-03-01') THEN 3
            ELSE 4
        END AS in_run
    FROM journey_size j
    JOIN all_conversions USING (conv_id)
)
SELECT
    run_no,
    count(*) FILTER (in_run = run_no) AS journeys_sent,
    coalesce(sum(n) FILTER (in_run = run_no), 0)::BIGINT AS sessions_sent,
    sessions_sent AS attribution_rows,
    coalesce(sum(n), 0)::BIGINT AS stored_rows,
    (SELECT count(DISTINCT (channel_name, event_date)) FROM session_sources) AS report_rows,
    coalesce(sum(revenue), 0) AS report_revenue
FROM (VALUES (1), (2), (3), (4)) AS runs (run_no)
LEFT JOIN attributed ON in_run <= run_no
GROUP BY run_no
