-- Sampled income events of each distinct persona row.
WITH d AS (SELECT DISTINCT * FROM personas),
e AS (SELECT user_id, unnest(generate_series(0, len(income_streams.income_events_last_6_months) - 1)) AS pos,
             income_streams.income_events_last_6_months AS ev FROM d WHERE income_streams.income_events_last_6_months IS NOT NULL)
SELECT user_id, CAST(pos AS INTEGER) AS position, ev[pos + 1].date AS date, ev[pos + 1].amount AS amount, ev[pos + 1].type AS type,
       ev[pos + 1].source AS source, coalesce(ev[pos + 1].type IN ('BACS', 'FPS', 'CHQ', 'CASH'), false) AS valid_type,
       ev[pos + 1].date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AS in_period
FROM e
