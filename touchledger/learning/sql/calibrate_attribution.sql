SELECT *, ihc * coalesce(factor, 1) AS calibrated_ihc, ihc_revenue * coalesce(factor, 1) AS calibrated_revenue
FROM equal_report
LEFT JOIN (
    SELECT channel_name, greatest(sum(lift) / sum(credit), 0) AS factor FROM test_lift GROUP BY ALL HAVING sum(credit) > 0
) USING (channel_name)
