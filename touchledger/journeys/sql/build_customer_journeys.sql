SELECT
    conv_id AS conversion_id,
    session_id,
    event_date || ' ' || event_time AS timestamp,
    channel_name AS channel_label,
    holder_engagement,
    closer_engagement,
    (recency = 1)::INT AS conversion,
    impression_interaction,
    step_no
FROM journey
