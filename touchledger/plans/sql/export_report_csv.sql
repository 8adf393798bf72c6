SELECT *, cost / nullif(ihc, 0) AS cpo, ihc_revenue / nullif(cost, 0) AS roas,
    row_number() OVER (ORDER BY date, channel_name) AS row_no
FROM stored_report
