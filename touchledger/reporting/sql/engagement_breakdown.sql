WITH sums AS (
    SELECT
        channel_name,
        holder_engagement = 1 AS holder,
        closer_engagement = 1 AS closer,
        impression_interaction = 1 AS impression,
        count(*) AS sessions,
        sum(cost) AS cost,
        sum(ihc) AS ihc,
        sum(ihc_revenue) AS ihc_revenue
    FROM stored_ledger
    GROUP BY CUBE (channel_name, holder, closer, impression)
)
SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas FROM sums WHERE sessions > 0
