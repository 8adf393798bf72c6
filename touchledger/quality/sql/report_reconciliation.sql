WITH
entries AS (
    SELECT
        CASE
            WHEN s.session_id IS NULL THEN 'cost_without_session'
            WHEN moment IS NULL THEN 'cost_invalid_time'
            WHEN journeys > 0 THEN 'cost_credited'
            ELSE 'cost_uncredited'
        END AS bucket,
        coalesce(c.cost, 0) AS amount
    FROM session_costs c
    LEFT JOIN equal_ledger s ON s.session_id = c.session_id
    UNION ALL
    SELECT
        CASE
            WHEN moment IS NULL THEN 'revenue_invalid_time'
            WHEN conv_id IN (SELECT conv_id FROM journey) THEN 'revenue_credited'
            ELSE 'revenue_uncredited'
        END,
        revenue
    FROM all_conversions
),
buckets (bucket) AS (
    VALUES ('cost_without_session'), ('cost_invalid_time'), ('cost_credited'), ('cost_uncredited'),
        ('revenue_invalid_time'), ('revenue_credited'), ('revenue_uncredited')
)
SELECT bucket, count(amount) AS row_count, coalesce(sum(amount), 0) AS amount
FROM buckets
LEFT JOIN entries USING (bucket)
GROUP BY ALL
