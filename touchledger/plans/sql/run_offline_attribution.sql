SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas FROM equal_report
