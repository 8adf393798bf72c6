WITH
sessions AS (
    SELECT
        count(*) - count(COLUMNS(* EXCLUDE (delivery_id, arrived_at))) AS "null:\0",
        count(session_id) - count(DISTINCT session_id) AS repeated_key,
        count(DISTINCT session_id) FILTER (session_id IN (SELECT session_id FROM session_sources)) AS stored_key
    FROM session_feed
),
orders AS (
    SELECT
        count(*) - count(COLUMNS(* EXCLUDE (delivery_id, arrived_at))) AS "null:\0",
        count(conv_id) - count(DISTINCT conv_id) AS repeated_key,
        count(DISTINCT conv_id) FILTER (conv_id IN (SELECT conv_id FROM conversions)) AS stored_key
    FROM conversion_feed
),
costs AS (
    SELECT
        count(*) - count(session_id) AS "null:session_id",
        count(session_id) - count(DISTINCT session_id) AS repeated_key,
        count(DISTINCT session_id) FILTER (session_id IN (SELECT session_id FROM session_costs)) AS stored_key
    FROM cost_feed
)
SELECT 'session_feed' AS table_name, * FROM (UNPIVOT sessions ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'conversion_feed', * FROM (UNPIVOT orders ON COLUMNS(*))
UNION ALL
SELECT 'cost_feed', * FROM (UNPIVOT costs ON COLUMNS(*))
