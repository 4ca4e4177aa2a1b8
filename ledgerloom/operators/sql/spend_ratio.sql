-- In-period GBP spend as a share of income per user, and the 70-90% band.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
x AS (SELECT * FROM l WHERE upper(trim(currency)) = 'GBP' AND timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
a AS (SELECT user_id, CAST(coalesce(sum(amount) FILTER (WHERE is_income), 0) AS DECIMAL(18,2)) AS income,
             CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS spend
      FROM x GROUP BY user_id)
SELECT user_id, income, spend, CASE WHEN income > 0 THEN CAST(spend AS DOUBLE) / CAST(income AS DOUBLE) END AS ratio,
       CASE WHEN income > 0 THEN 0.70 * income <= spend AND spend <= 0.90 * income END AS in_band
FROM a
