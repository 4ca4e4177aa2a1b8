-- Reported tokens, calls, failures and cost per run, stage and model.
WITH j AS (SELECT q.run_id, q.stage, q.model, r.* EXCLUDE (request_id) FROM model_responses r JOIN model_requests q USING (request_id)),
a AS (SELECT run_id, stage, model, count(*) AS calls, count(error) AS failures,
        CAST(sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) AS BIGINT) AS tokens FROM j GROUP BY ALL)
SELECT a.*, a.tokens / 1000.0 * CAST(p.usd_per_1k AS DOUBLE) AS cost_usd FROM a LEFT JOIN prices p ON p.model = a.model
