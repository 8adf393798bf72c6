WITH scored AS (
    SELECT *, 1 + (holder_engagement = 1)::INT + (closer_engagement = 1)::INT + (recency = 1)::INT AS points
    FROM journey
    WHERE n <= 200
)
SELECT conv_id, session_id, points / sum(points) OVER (PARTITION BY conv_id) AS ihc FROM scored
