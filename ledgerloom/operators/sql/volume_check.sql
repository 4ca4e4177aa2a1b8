-- Ledger volume per persona against the 60-150 rule, with period activity.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
a AS (SELECT user_id, count(*) AS n,
        count(DISTINCT CASE WHEN timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
              THEN date_trunc('month', timestamp AT TIME ZONE 'UTC') END) AS am,
        count(*) FILTER (WHERE timestamp IS NOT NULL AND NOT (timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00')) AS op,
        count(*) FILTER (WHERE timestamp IS NULL) AS nt
      FROM l GROUP BY user_id)
SELECT u.user_id, coalesce(n, 0) AS n_rows, coalesce(n, 0) BETWEEN 60 AND 150 AS in_band,
       CAST(coalesce(am, 0) AS INTEGER) AS active_months, coalesce(op, 0) AS outside_period,
       coalesce(nt, 0) AS null_timestamps
FROM (SELECT DISTINCT user_id FROM personas) u LEFT JOIN a USING (user_id)
