WITH
channel_labels AS (
    SELECT
        channel_name,
        translate(channel_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        trim(regexp_replace(lowered, '[ \t\r\n]+', ' ', 'g'), ' ') AS folded,
        first(channel_name) OVER (PARTITION BY folded ORDER BY count(*) DESC, channel_name) AS main_label
    FROM session_sources
    GROUP BY channel_name
),
visits AS (
    SELECT DISTINCT ON (user_id, event_date, event_time, main_label)
        user_id, event_date, moment, main_label AS channel_name, cost
    FROM all_sessions
    JOIN channel_labels USING (channel_name)
    ORDER BY session_id
),
entries AS (
    SELECT channel_name, event_date, 0 AS cost, 1 / count(*) OVER (PARTITION BY conv_id) AS weight, revenue
    FROM all_conversions c
    JOIN visits s ON s.user_id = c.user_id AND s.moment < c.moment
    UNION ALL
    SELECT channel_name, event_date, cost, 0, 0 FROM visits
),
sums AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
    FROM entries
    GROUP BY ALL
)
SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas FROM sums
