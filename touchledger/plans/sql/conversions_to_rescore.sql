WITH
earlier AS (SELECT conv_id, session_id, true AS was_in FROM journey),
later AS (
    SELECT conv_id, session_id, true AS is_in
    FROM all_conversions c
    JOIN merged_session s ON s.user_id = c.user_id AND s.moment < c.moment
),
edited AS (FROM delivered_session EXCEPT FROM session_sources)
SELECT
    conv_id,
    count(*) FILTER (was_in IS NULL) AS added,
    count(*) FILTER (is_in IS NULL) AS removed,
    count(*) FILTER (was_in AND is_in AND session_id IN (SELECT session_id FROM edited)) AS changed,
    count(is_in) AS sessions
FROM earlier
FULL JOIN later USING (conv_id, session_id)
GROUP BY conv_id
HAVING added + removed + changed > 0
