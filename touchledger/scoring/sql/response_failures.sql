SELECT response_id, request_id, attempt, http_status, failure AS reason,
    attempt = max(attempt) OVER (PARTITION BY request_id) AS is_final
FROM reply
QUALIFY failure IS NOT NULL
