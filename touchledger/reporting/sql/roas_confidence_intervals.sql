WITH spend AS (SELECT channel_name, sum(cost) AS cost FROM all_sessions GROUP BY ALL)
SELECT
    channel_name,
    cost,
    count(conv_id) AS journeys,
    coalesce(sum(revenue * touches / n), 0) / cost AS roas,
    sqrt(coalesce(sum(pow(revenue * touches / n, 2)), 0)) / cost AS standard_error,
    roas - 1.96 * standard_error AS roas_low,
    roas + 1.96 * standard_error AS roas_high
FROM spend
LEFT JOIN journey_channel USING (channel_name)
WHERE cost > 0
GROUP BY channel_name, cost
