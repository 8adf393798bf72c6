SELECT conv_id, round(sum(ihc), 8) AS ihc_sum, count(*) AS sessions
FROM attribution_customer_journey
GROUP BY ALL
HAVING abs(sum(ihc) - 1) > 0.000001
