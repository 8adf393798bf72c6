WITH
periods AS (
    SELECT 'week' AS grain, coalesce(strftime(date_trunc('week', real_day), '%Y-%m-%d'), 'unknown') AS period, *
    FROM stored_ledger
    UNION ALL
    SELECT 'month', coalesce(strftime(real_day, '%Y-%m'), 'unknown'), * FROM stored_ledger
    UNION ALL
    SELECT 'all', 'all', * FROM stored_ledger
),
sums AS (
    SELECT grain, period, channel_name, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
    FROM periods
    GROUP BY grain, period, ROLLUP (channel_name)
)
SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas FROM sums
