SELECT channel_name, count(*) AS journeys, sum(1 / channels) AS ihc, sum(revenue / channels) AS ihc_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY conv_id) AS channels FROM journey_channel)
GROUP BY ALL
