-- Prompts sent more than once (same model and first message content).
WITH k AS (SELECT request_id, stage, sha256(model || chr(0) || messages[1].content) AS cache_key FROM model_requests)
SELECT cache_key, count(*) AS n_requests, min(request_id) AS first_request_id, list_sort(list_distinct(list(stage))) AS stages
FROM k WHERE cache_key IS NOT NULL GROUP BY cache_key HAVING count(*) >= 2
