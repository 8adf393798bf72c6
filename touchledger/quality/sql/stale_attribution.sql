SELECT
    conv_id,
    CASE WHEN count(ihc) = 0 THEN 'unscored' WHEN count(n) = 0 THEN 'obsolete' ELSE 'stale' END AS status,
    count(*) FILTER (ihc IS NULL) AS missing_sessions,
    count(*) FILTER (n IS NULL) AS extra_sessions,
    count(*) FILTER (ihc IS NOT NULL AND n IS NOT NULL) AS shared_sessions
FROM journey
FULL JOIN attribution_customer_journey USING (conv_id, session_id)
GROUP BY conv_id
HAVING missing_sessions + extra_sessions > 0
