SELECT DISTINCT
    delivery_id,
    make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
    session_id,
    CASE
        WHEN session_id IS NULL THEN 'session_id'
        WHEN user_id IS NULL THEN 'user_id'
        WHEN event_date IS NULL THEN 'event_date'
        WHEN event_time IS NULL THEN 'event_time'
        WHEN channel_name IS NULL THEN 'channel_name'
        WHEN holder_engagement IS NULL THEN 'holder_engagement'
        WHEN closer_engagement IS NULL THEN 'closer_engagement'
        WHEN impression_interaction IS NULL THEN 'impression_interaction'
    END AS rejected_for
FROM session_feed
