WITH
channel_days AS (
    SELECT channel_name, event_date AS date, real_day, round(sum(cost), 3) AS cost
    FROM all_sessions
    WHERE real_day IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT d.channel_name, d.date, d.cost, quantile_disc(e.cost, 0.5) AS usual_cost, count(*)::INT AS history_days
    FROM channel_days d
    JOIN channel_days e ON e.channel_name = d.channel_name AND d.real_day - e.real_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, if(cost > usual_cost, 'high', 'low') AS direction
FROM judged
WHERE history_days >= 7 AND usual_cost > 0 AND (cost > 2 * usual_cost OR cost < usual_cost / 2)
