WITH
candidates AS (
    SELECT *, NULL::BIGINT AS delivery_id FROM conversions
    UNION
    SELECT conv_id, user_id, conv_date, conv_time, revenue, delivery_id
    FROM conversion_feed
    WHERE COLUMNS(*) IS NOT NULL
),
versions AS (
    SELECT *, row(user_id, conv_date, conv_time, revenue) AS content
    FROM candidates
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY conv_id ORDER BY delivery_id NULLS FIRST)
)
SELECT
    conv_id,
    row_number() OVER (PARTITION BY conv_id ORDER BY delivery_id NULLS FIRST)::INT AS version,
    user_id,
    conv_date,
    conv_time,
    revenue,
    delivery_id,
    version = count(*) OVER (PARTITION BY conv_id) AS is_current
FROM versions
