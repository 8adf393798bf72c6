SELECT channel_name, event_date AS date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
FROM stored_weight
GROUP BY ALL
