WITH RECURSIVE
overall AS (SELECT count(*) AS all_journeys FROM journey_size),
single AS (
    SELECT *, count(*) OVER (PARTITION BY channel_name) / all_journeys AS support FROM journey_channel, overall
),
occurrence AS (
    SELECT conv_id, revenue, []::VARCHAR[] AS members, 1::DOUBLE AS by_chance FROM journey_size
    UNION ALL
    SELECT o.conv_id, o.revenue, list_append(members, channel_name), by_chance * support
    FROM occurrence o
    JOIN single s ON s.conv_id = o.conv_id AND (len(members) = 0 OR channel_name > members[-1])
    QUALIFY 50 * count(*) OVER (PARTITION BY members, channel_name) >= greatest(500, all_journeys)
)
SELECT
    array_to_string(members, ' + ') AS channels,
    len(members)::INT AS set_size,
    count(*) AS journeys,
    sum(revenue) AS revenue,
    count(*) / all_journeys AS support,
    count(*) / all_journeys / min(by_chance) AS lift
FROM occurrence, overall
WHERE len(members) > 0
GROUP BY members, all_journeys
