WITH channel_labels AS (
    SELECT
        channel_name,
        translate(channel_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        trim(regexp_replace(lowered, '[ \t\r\n]+', ' ', 'g'), ' ') AS folded,
        count(*) AS sessions,
        sum(cost) AS cost
    FROM all_sessions
    GROUP BY channel_name
)
SELECT channel_name, folded,
    first(channel_name) OVER (PARTITION BY folded ORDER BY sessions DESC, channel_name) AS main_label,
    sessions, cost
FROM channel_labels
