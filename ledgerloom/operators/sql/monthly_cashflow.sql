-- GBP cash flow per user and UTC month.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE upper(trim(currency)) = 'GBP' AND timestamp IS NOT NULL),
a AS (SELECT user_id, CAST(date_trunc('month', timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
  CAST(coalesce(sum(amount) FILTER (WHERE is_income), 0) AS DECIMAL(18,2)) AS income,
  CAST(coalesce(sum(amount) FILTER (WHERE is_income IS NOT TRUE AND amount > 0), 0) AS DECIMAL(18,2)) AS other_credits,
  CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS spend, count(*) AS n_rows
  FROM l GROUP BY ALL)
SELECT user_id, month, income, other_credits, spend, CAST(income + other_credits - spend AS DECIMAL(18,2)) AS net, n_rows,
       month >= DATE '2025-01-01' AND month < DATE '2025-07-01' AS in_period FROM a
