WITH answers AS (
    SELECT *, if(json_valid(body), body, NULL) AS answer FROM api_responses
)
SELECT response_id, station_id, fetched_at, http_status,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'failed_call'
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_body'
        WHEN coalesce(json_array_length(answer, '$.days'), 0) = 0 THEN 'no_days'
    END AS problem
FROM answers
WHERE problem IS NOT NULL
