SELECT conv_id, session_id, channel_name, event_date AS date, revenue, ihc, ihc * revenue AS ihc_revenue
FROM stored_weight
