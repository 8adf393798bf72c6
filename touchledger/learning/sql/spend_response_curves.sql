SELECT
    channel_name,
    count(*) AS days,
    exp(regr_intercept(ln(ihc_revenue), ln(cost))) AS multiplier,
    regr_slope(ln(ihc_revenue), ln(cost)) AS elasticity
FROM equal_report
WHERE cost > 0.0001 AND ihc_revenue > 0.0001
GROUP BY channel_name
HAVING count(*) >= 10 AND max(cost) - min(cost) > 0.0001
