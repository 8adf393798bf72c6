WITH checked AS (
    SELECT
        *,
        session_id IN (SELECT session_id FROM session_sources) AS has_session,
        conv_id IN (SELECT conv_id FROM conversions) AS has_conversion
    FROM attribution_customer_journey
)
SELECT 'session_costs' AS table_name, '' AS conv_id, session_id, 'session' AS missing, cost AS amount
FROM session_costs
ANTI JOIN session_sources USING (session_id)
UNION ALL
SELECT 'attribution_customer_journey', conv_id, session_id,
    CASE WHEN has_session THEN 'conversion' WHEN has_conversion THEN 'session' ELSE 'both' END, ihc
FROM checked
WHERE NOT (has_session AND has_conversion)
