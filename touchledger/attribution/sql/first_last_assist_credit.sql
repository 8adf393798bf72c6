WITH roles AS (
    SELECT conv_id, revenue, channel_name, bool_or(step_no = 1) AS opens, bool_or(recency = 1) AS closes,
        bool_or(recency > 1) AS assists
    FROM journey
    GROUP BY ALL
)
SELECT
    channel_name,
    count(*) FILTER (opens) AS first_conversions,
    count(*) FILTER (closes) AS last_conversions,
    count(*) FILTER (assists) AS assisted_conversions,
    sum(if(opens, revenue, 0)) AS first_revenue,
    sum(if(closes, revenue, 0)) AS last_revenue,
    sum(if(assists, revenue, 0)) AS assisted_revenue
FROM roles
GROUP BY ALL
