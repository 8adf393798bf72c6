WITH
priced AS (
    SELECT channel_name, event_date, c.session_id IS NOT NULL AS has_row, cost
    FROM session_sources s
    LEFT JOIN session_costs c ON c.session_id = s.session_id
),
paid AS (
    SELECT channel_name, avg(cost) AS channel_mean
    FROM priced
    GROUP BY ALL
    HAVING count(*) FILTER (cost > 0) > count(*) / 2
)
SELECT
    channel_name,
    event_date AS date,
    count(*) AS sessions,
    count(*) FILTER (NOT has_row) AS without_row,
    count(*) FILTER (has_row AND cost IS NULL) AS null_costs,
    (without_row + null_costs) * coalesce(avg(cost), channel_mean) AS estimated_missing_cost
FROM priced
JOIN paid USING (channel_name)
GROUP BY channel_name, event_date, channel_mean
