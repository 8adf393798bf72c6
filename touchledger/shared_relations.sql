WITH
-- `moment` is in seconds since 1970, and null unless both the date and the time are valid.
all_sessions AS (
    SELECT
        s.*,
        coalesce(c.cost, 0) AS cost,
        CASE WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d') THEN try_cast(event_date AS DATE) END AS real_day,
        CASE
            WHEN regexp_full_match(event_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN epoch(real_day + try_cast(event_time AS TIME))::BIGINT
        END AS moment
    FROM session_sources s
    LEFT JOIN session_costs c USING (session_id)
),
all_conversions AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(conv_date, '\d{4}-\d\d-\d\d') THEN try_cast(conv_date AS DATE) END AS real_day,
        CASE
            WHEN regexp_full_match(conv_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN epoch(real_day + try_cast(conv_time AS TIME))::BIGINT
        END AS moment
    FROM conversions
),
-- One row per conversion and session of its journey. `n` is the journey's size, and `recency` is 1 on its last touch.
journey AS (
    SELECT
        c.conv_id,
        c.conv_date,
        c.revenue,
        s.*,
        c.moment - s.moment AS lag_seconds,
        count(*) OVER (PARTITION BY c.conv_id) AS n,
        row_number() OVER (PARTITION BY c.conv_id ORDER BY s.moment, s.session_id) AS step_no,
        row_number() OVER (PARTITION BY c.conv_id ORDER BY s.moment DESC, s.session_id) AS recency
    FROM all_conversions c
    JOIN all_sessions s ON s.user_id = c.user_id AND s.moment < c.moment
),
journey_size AS (
    SELECT DISTINCT conv_id, user_id, revenue, n FROM journey
),
journey_channel AS (
    SELECT conv_id, revenue, n, channel_name, count(*) AS touches, min(step_no) AS first_step
    FROM journey
    GROUP BY ALL
),
stored_weight AS (
    SELECT conv_id, session_id, channel_name, event_date, revenue, ihc
    FROM attribution_customer_journey
    JOIN session_sources USING (session_id)
    JOIN conversions USING (conv_id)
),
-- Every session with its total credit, under the equal split and under the stored weights.
equal_ledger AS (
    SELECT s.*, coalesce(journeys, 0) AS journeys, coalesce(ihc, 0) AS ihc, coalesce(ihc_revenue, 0) AS ihc_revenue
    FROM all_sessions s
    LEFT JOIN (
        SELECT session_id, count(*) AS journeys, sum(1 / n) AS ihc, sum(revenue / n) AS ihc_revenue
        FROM journey
        GROUP BY ALL
    ) USING (session_id)
),
stored_ledger AS (
    SELECT s.*, coalesce(ihc, 0) AS ihc, coalesce(ihc_revenue, 0) AS ihc_revenue
    FROM all_sessions s
    LEFT JOIN (
        SELECT session_id, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue FROM stored_weight GROUP BY ALL
    ) USING (session_id)
),
equal_report AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
    FROM equal_ledger
    GROUP BY ALL
),
stored_report AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
    FROM stored_ledger
    GROUP BY ALL
),
-- Each logged reply once, with the reason why it failed, if it did.
reply AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        CASE
            WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN coalesce(try_cast((document -> 'statusCode')::VARCHAR AS DOUBLE), 0) NOT IN (200, 206)
                THEN 'bad_status'
            WHEN (document -> 'partialFailureErrors')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '[]', '{}', '""')
                THEN 'partial_failure'
        END AS failure
    FROM (SELECT DISTINCT * FROM scorer_responses)
),
reply_item AS (
    SELECT
        response_id,
        item_no::INT AS item_no,
        request_id,
        CASE WHEN json_type(item, '$.conversion_id') = 'VARCHAR' THEN item ->> '$.conversion_id' END AS conversion_id,
        CASE WHEN json_type(item, '$.session_id') = 'VARCHAR' THEN item ->> '$.session_id' END AS session_id,
        CASE WHEN json_type(item, '$.ihc') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> '$.ihc')::DOUBLE END AS ihc
    FROM reply, unnest(json_extract(document, '$.value[*]')) WITH ORDINALITY AS items (item, item_no)
    WHERE failure IS NULL
),
answered_weight AS (
    SELECT conversion_id AS conv_id, session_id, ihc
    FROM reply_item
    WHERE conversion_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY conversion_id)
        AND item_no = max(item_no) OVER (PARTITION BY response_id, conversion_id, session_id)
),
-- The newest complete delivery for each key.
delivered_session AS (
    SELECT DISTINCT ON (session_id) * EXCLUDE (delivery_id, arrived_at)
    FROM session_feed
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY delivery_id DESC
),
delivered_conversion AS (
    SELECT DISTINCT ON (conv_id) * EXCLUDE (delivery_id, arrived_at)
    FROM conversion_feed
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY delivery_id DESC
),
delivered_cost AS (
    SELECT DISTINCT ON (session_id) session_id, cost
    FROM cost_feed
    WHERE session_id IS NOT NULL
    ORDER BY delivery_id DESC
),
-- The valid date and time texts of the tables and feeds, with their moments.
valid_time AS (
    SELECT date_text, time_text, epoch(try_cast(date_text AS DATE) + try_cast(time_text AS TIME))::BIGINT AS moment
    FROM (
        SELECT event_date AS date_text, event_time AS time_text FROM session_sources
        UNION SELECT event_date, event_time FROM session_feed
        UNION SELECT conv_date, conv_time FROM conversions
        UNION SELECT conv_date, conv_time FROM conversion_feed
    )
    WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
        AND regexp_full_match(time_text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND moment IS NOT NULL
),
merged_session AS (
    SELECT s.*, moment
    FROM (FROM delivered_session UNION ALL FROM session_sources ANTI JOIN delivered_session USING (session_id)) s
    LEFT JOIN valid_time ON date_text = event_date AND time_text = event_time
),
merged_conversion AS (
    SELECT c.*, moment
    FROM (FROM delivered_conversion UNION ALL FROM conversions ANTI JOIN delivered_conversion USING (conv_id)) c
    LEFT JOIN valid_time ON date_text = conv_date AND time_text = conv_time
),
merged_cost AS (
    FROM delivered_cost UNION ALL FROM session_costs ANTI JOIN delivered_cost USING (session_id)
),
-- Each holdout test's users once, with `withheld` null for those listed in both arms.
test_member AS (
    SELECT channel_name, starts_at, ends_at, user_id, if(min(withheld) = max(withheld), min(withheld), NULL) AS withheld
    FROM (FROM holdout_assignments WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY ALL
),
test_outcome AS (
    SELECT m.*, count(c.conv_id) AS orders, coalesce(sum(touches / n), 0) AS credit
    FROM test_member m
    LEFT JOIN all_conversions c ON c.user_id = m.user_id AND moment >= epoch(starts_at) AND moment < epoch(ends_at)
    LEFT JOIN journey_channel j ON j.conv_id = c.conv_id AND j.channel_name = m.channel_name
    GROUP BY ALL
),
test_lift AS (
    SELECT
        channel_name,
        starts_at,
        ends_at,
        count(*) FILTER (NOT withheld) AS served_users,
        count(*) FILTER (withheld) AS withheld_users,
        (sum(orders) FILTER (NOT withheld))::BIGINT AS served_orders,
        (sum(orders) FILTER (withheld))::BIGINT AS withheld_orders,
        sum(credit) FILTER (NOT withheld) AS credit,
        served_users * sqrt(
            var_samp(orders) FILTER (NOT withheld) / served_users + var_samp(orders) FILTER (withheld) / withheld_users
        ) AS standard_error,
        served_orders - withheld_orders * (served_users / withheld_users) AS lift
    FROM test_outcome
    GROUP BY channel_name, starts_at, ends_at
    HAVING least(served_users, withheld_users) >= 2
)
