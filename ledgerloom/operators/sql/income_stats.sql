-- Monthly income series statistics per persona beside the stated values.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE is_income AND upper(trim(currency)) = 'GBP'
           AND timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
m AS (SELECT user_id, CAST(date_trunc('month', timestamp AT TIME ZONE 'UTC') AS DATE) AS month, sum(amount) AS inc, count(*) AS n FROM l GROUP BY ALL),
u AS (SELECT DISTINCT user_id FROM personas),
s AS (SELECT u.user_id, CAST(mo AS DATE) AS month FROM u, unnest([DATE '2025-01-01', DATE '2025-02-01', DATE '2025-03-01', DATE '2025-04-01', DATE '2025-05-01', DATE '2025-06-01']) t(mo)),
x AS (SELECT s.user_id, CAST(coalesce(m.inc, 0) AS DOUBLE) AS v, m.n IS NULL AS empty FROM s LEFT JOIN m USING (user_id, month)),
a AS (SELECT user_id, avg(v) AS mean_monthly, stddev_samp(v) AS std_monthly, CAST(count(*) FILTER (WHERE empty) AS INTEGER) AS empty_months FROM x GROUP BY user_id),
st AS (SELECT user_id,
  CASE WHEN count(DISTINCT coalesce(income_streams.average_monthly_income_in_gbp, income_streams.average_monthly_income_gbp)) = 1 THEN min(coalesce(income_streams.average_monthly_income_in_gbp, income_streams.average_monthly_income_gbp)) END AS stated_mean,
  CASE WHEN count(DISTINCT coalesce(income_streams.monthly_income_standard_deviation_in_gbp, income_streams.monthly_income_std_dev_gbp)) = 1 THEN min(coalesce(income_streams.monthly_income_standard_deviation_in_gbp, income_streams.monthly_income_std_dev_gbp)) END AS stated_std,
  CASE WHEN count(DISTINCT coalesce(income_streams.monthly_income_variance_in_percent, income_streams.monthly_income_variance_pct)) = 1 THEN min(coalesce(income_streams.monthly_income_variance_in_percent, income_streams.monthly_income_variance_pct)) END AS stated_variance_pct
  FROM personas GROUP BY user_id)
SELECT a.user_id, mean_monthly, std_monthly, CASE WHEN mean_monthly <> 0 THEN std_monthly / mean_monthly * 100 END AS variance_pct,
       stated_mean, stated_std, stated_variance_pct, empty_months FROM a JOIN st USING (user_id)
