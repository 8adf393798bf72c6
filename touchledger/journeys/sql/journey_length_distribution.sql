SELECT
    n AS sessions,
    count(*) AS journeys,
    sum(revenue) AS revenue,
    quantile_disc(lag_seconds, 0.5) AS median_seconds,
    sum(count(*)) OVER (ORDER BY n) / sum(count(*)) OVER () AS cumulative_share
FROM journey
WHERE step_no = 1
GROUP BY n
