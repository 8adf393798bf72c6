SELECT
    user_id,
    count(*) AS open_sessions,
    make_timestamp(min(moment) * 1000000) AS first_at,
    make_timestamp(max(moment) * 1000000) AS last_at,
    first(channel_name ORDER BY moment DESC, session_id) AS last_channel,
    (SELECT count(c.moment) FROM all_conversions c WHERE c.user_id = s.user_id) AS earlier_orders
FROM equal_ledger s
WHERE moment IS NOT NULL AND journeys = 0
GROUP BY user_id
