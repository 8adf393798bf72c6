WITH
channel_days AS (
    SELECT channel_name, event_date AS date, real_day, sum(cost) AS cost, sum(ihc) AS ihc,
        sum(ihc_revenue) AS ihc_revenue
    FROM equal_ledger
    WHERE real_day IS NOT NULL
    GROUP BY ALL
),
history AS (
    SELECT d.channel_name, d.date, d.real_day - e.real_day < 7 AS is_current, e.cost, e.ihc, e.ihc_revenue
    FROM channel_days d
    JOIN channel_days e ON e.channel_name = d.channel_name AND d.real_day - e.real_day BETWEEN 0 AND 13
)
SELECT
    channel_name,
    date,
    sum(cost) FILTER (is_current) AS cost,
    sum(ihc) FILTER (is_current) AS ihc,
    sum(ihc_revenue) FILTER (is_current) AS ihc_revenue,
    sum(cost) FILTER (is_current) / nullif(sum(ihc) FILTER (is_current), 0) AS cpo,
    sum(ihc_revenue) FILTER (is_current) / nullif(sum(cost) FILTER (is_current), 0) AS roas,
    sum(ihc_revenue) FILTER (NOT is_current) / nullif(sum(cost) FILTER (NOT is_current), 0) AS previous_roas
FROM history
GROUP BY channel_name, date
