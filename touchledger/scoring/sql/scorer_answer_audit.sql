WITH
asked AS (
    SELECT DISTINCT response_id, conversion_id
    FROM reply, unnest(conversion_ids) AS ids (conversion_id)
    WHERE failure IS NULL AND conversion_id IS NOT NULL
),
given AS (SELECT * FROM reply_item WHERE conversion_id IS NOT NULL)
SELECT response_id, conversion_id, 'omitted' AS finding FROM asked ANTI JOIN given USING (response_id, conversion_id)
UNION
SELECT response_id, conversion_id, 'unasked' FROM given ANTI JOIN asked USING (response_id, conversion_id)
UNION
SELECT response_id, conversion_id, 'incomplete' FROM given WHERE session_id IS NULL OR ihc IS NULL
UNION
SELECT response_id, conversion_id, 'repeated_session'
FROM given
GROUP BY response_id, conversion_id, session_id
HAVING count(session_id) > 1
UNION
SELECT response_id, conversion_id, 'negative_weight' FROM given WHERE ihc < 0
UNION
SELECT response_id, conversion_id, 'wrong_sum'
FROM given
GROUP BY response_id, conversion_id
HAVING abs(coalesce(sum(ihc), 0) - 1) > 0.000001
