-- Median gap between income payments per user and source, cadence class, tuition weeks over the limit.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE is_income AND timestamp IS NOT NULL),
g AS (SELECT *, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY user_id, source_type ORDER BY timestamp, txn_seq))) / 86400000000.0 AS gap FROM l),
a AS (SELECT user_id, source_type, count(*) AS payments, median(gap) AS median_gap_days FROM g GROUP BY ALL),
w AS (SELECT user_id, source_type, count(*) AS weeks_over_limit FROM (
        SELECT user_id, source_type, date_trunc('week', timestamp AT TIME ZONE 'UTC') AS wk, count(*) AS n FROM l WHERE source_type = 'tuition' GROUP BY ALL)
      WHERE n > 2 GROUP BY ALL)
SELECT a.user_id, a.source_type, payments, median_gap_days,
  CASE WHEN median_gap_days IS NULL THEN NULL WHEN median_gap_days BETWEEN 5 AND 9 THEN 'weekly' WHEN median_gap_days BETWEEN 10 AND 18 THEN 'fortnightly'
       WHEN median_gap_days BETWEEN 25 AND 35 THEN 'monthly' ELSE 'irregular' END AS cadence, coalesce(weeks_over_limit, 0) AS weeks_over_limit
FROM a LEFT JOIN w ON a.user_id = w.user_id AND a.source_type IS NOT DISTINCT FROM w.source_type
