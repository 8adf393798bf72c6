SELECT
    user_id,
    row_number() OVER (ORDER BY sum(n) DESC, user_id)::INT AS place,
    count(*) AS journeys,
    sum(n)::BIGINT AS journey_rows,
    max(n) AS longest_journey,
    sum(n) / sum(sum(n)) OVER () AS row_share
FROM journey_size
GROUP BY user_id
QUALIFY place <= 100
