WITH
orders AS (
    SELECT conv_id, row_number() OVER (PARTITION BY user_id ORDER BY moment, conv_id) AS order_no
    FROM all_conversions
    WHERE moment IS NOT NULL
),
owned AS (
    SELECT DISTINCT ON (session_id) session_id, conv_id, order_no, revenue
    FROM journey
    JOIN orders USING (conv_id)
    ORDER BY order_no
)
SELECT session_id, conv_id, order_no, 1 / count(*) OVER (PARTITION BY conv_id) AS ihc, ihc * revenue AS ihc_revenue
FROM owned
