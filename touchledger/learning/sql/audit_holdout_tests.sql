WITH known AS (
    SELECT
        *,
        EXISTS (
            FROM all_sessions s
            WHERE s.user_id = m.user_id AND s.channel_name = m.channel_name
                AND moment >= epoch(starts_at) AND moment < epoch(ends_at)
        ) AS met,
        (
            SELECT count(*) FROM all_conversions c
            WHERE c.user_id = m.user_id AND moment >= epoch(starts_at) - 28 * 86400 AND moment < epoch(starts_at)
        ) AS earlier
    FROM test_member m
)
SELECT
    channel_name,
    starts_at,
    ends_at,
    count(*) FILTER (NOT withheld) AS served_users,
    count(*) FILTER (withheld) AS withheld_users,
    count(*) FILTER (withheld IS NULL) AS conflicting_users,
    count(*) FILTER (met AND NOT withheld) AS reached_users,
    count(*) FILTER (met AND withheld) AS leaked_users,
    avg(earlier) FILTER (NOT withheld) AS served_prior,
    avg(earlier) FILTER (withheld) AS withheld_prior,
    sqrt(var_samp(earlier) FILTER (NOT withheld) / served_users + var_samp(earlier) FILTER (withheld) / withheld_users)
        AS prior_standard_error
FROM known
GROUP BY channel_name, starts_at, ends_at
