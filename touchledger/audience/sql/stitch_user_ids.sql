WITH RECURSIVE
seen AS (SELECT session_id, user_id FROM session_sources UNION SELECT session_id, user_id FROM session_feed),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM seen a
    JOIN seen b ON b.session_id = a.session_id AND b.user_id <> a.user_id
),
reachable AS (
    SELECT user_id, user_id AS other FROM links
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS person_id, count(*) AS group_size FROM reachable GROUP BY ALL
