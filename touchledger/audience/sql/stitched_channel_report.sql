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
),
people AS (SELECT user_id, min(other) AS person_id FROM reachable GROUP BY ALL),
visits AS (SELECT *, coalesce(person_id, user_id) AS person FROM all_sessions LEFT JOIN people USING (user_id)),
orders AS (SELECT *, coalesce(person_id, user_id) AS person FROM all_conversions LEFT JOIN people USING (user_id)),
entries AS (
    SELECT channel_name, event_date, 0::DOUBLE AS cost, 1 / count(*) OVER (PARTITION BY conv_id) AS weight, revenue
    FROM orders c
    JOIN visits s ON s.person = c.person AND s.moment < c.moment
    UNION ALL
    SELECT channel_name, event_date, cost, 0, 0 FROM visits
),
sums AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(weight) AS ihc, sum(weight * revenue) AS ihc_revenue
    FROM entries
    GROUP BY ALL
)
SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas FROM sums
