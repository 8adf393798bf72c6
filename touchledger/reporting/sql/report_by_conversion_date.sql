WITH orders AS (
    SELECT
        conv_id,
        if(row_number() OVER (PARTITION BY user_id ORDER BY moment, conv_id) = 1, 'first', 'repeat') AS order_type
    FROM all_conversions
    WHERE moment IS NOT NULL
)
SELECT conv_date, order_type, channel_name, count(DISTINCT conv_id) AS journeys, sum(1 / n) AS ihc,
    sum(revenue / n) AS ihc_revenue
FROM journey
JOIN orders USING (conv_id)
GROUP BY ALL
