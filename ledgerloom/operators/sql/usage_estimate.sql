-- Estimated tokens and cost per run and stage.
WITH r AS (SELECT *, coalesce(max_tokens, 4096) AS m FROM runs WHERE num_users > 0 AND batch_size > 0),
s AS (SELECT r.*, unnest(CASE WHEN stage = 'all' THEN ['personas', 'transactions'] ELSE [stage] END) AS st FROM r)
SELECT run_id, st AS stage, s.model,
  CAST(CASE WHEN st = 'personas' THEN floor(num_users::DOUBLE / batch_size::DOUBLE * m::DOUBLE) ELSE num_users::BIGINT * months * m END AS BIGINT) AS tokens,
  CAST(CASE WHEN st = 'personas' THEN ceil(num_users / least(batch_size, num_users)::DOUBLE) ELSE num_users END AS BIGINT) AS calls,
  CAST(CASE WHEN st = 'personas' THEN ceil(num_users / least(batch_size, num_users)::DOUBLE) ELSE num_users END AS BIGINT) * m AS tokens_by_calls,
  CAST(CASE WHEN st = 'personas' THEN floor(num_users::DOUBLE / batch_size::DOUBLE * m::DOUBLE) ELSE num_users::BIGINT * months * m END AS DOUBLE) / 1000.0 * CAST(p.usd_per_1k AS DOUBLE) AS cost_usd
FROM s LEFT JOIN prices p ON p.model = s.model
