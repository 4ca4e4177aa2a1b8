-- Requests still needing a model call.
WITH a AS (SELECT request_id, count(*) AS attempts,
             count(*) FILTER (WHERE error IS NULL AND content IS NOT NULL AND trim(content, ' ' || chr(9) || chr(10) || chr(13)) <> '') AS good
           FROM model_responses GROUP BY request_id)
SELECT q.request_id, q.run_id, q.stage, CASE WHEN a.attempts IS NULL THEN 'no_response' ELSE 'only_failed' END AS reason,
       coalesce(a.attempts, 0) AS attempts
FROM model_requests q LEFT JOIN a USING (request_id) WHERE coalesce(a.good, 0) = 0
