SELECT conv_id, session_id, ihc, true AS reused FROM answered_weight
UNION ALL
SELECT conv_id, session_id, 1 / n, false FROM journey ANTI JOIN answered_weight USING (conv_id) WHERE n <= 200
