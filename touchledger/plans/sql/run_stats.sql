SELECT
    count(DISTINCT conv_id) AS journeys_sent,
    count(*) AS sessions_sent,
    count(*) AS attribution_rows,
    (SELECT count(*) FROM equal_report) AS report_rows
FROM journey
