WITH
members AS (
    SELECT DISTINCT ON (user_id)
        user_id, channel_name, date_trunc('week', real_day)::DATE AS cohort_week, moment AS joined
    FROM all_sessions
    WHERE moment IS NOT NULL
    ORDER BY moment, session_id
),
activity AS (
    SELECT m.*, real_day, cost, 0 AS revenue, NULL AS buyer
    FROM all_sessions JOIN members m USING (user_id)
    WHERE moment IS NOT NULL
    UNION ALL
    SELECT m.*, real_day, 0, revenue, user_id FROM all_conversions JOIN members m USING (user_id) WHERE moment > joined
),
weekly AS (
    SELECT channel_name, cohort_week, ((real_day - cohort_week) // 7)::INT AS week_no, count(DISTINCT buyer) AS buyers,
        sum(cost) AS cost, sum(revenue) AS revenue
    FROM activity
    GROUP BY ALL
)
SELECT channel_name, cohort_week, week_no, cohort_users, buyers, sum(cost) OVER so_far AS total_cost,
    sum(revenue) OVER so_far AS total_revenue
FROM weekly
JOIN (SELECT channel_name, cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
    USING (channel_name, cohort_week)
WINDOW so_far AS (PARTITION BY channel_name, cohort_week ORDER BY week_no)
