-- Late arrivals per user (allowance 72 h) and rows loaded after the period.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE timestamp IS NOT NULL)
SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(timestamp) > 72 * 3600000000) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(timestamp)) / 3600000000.0 AS max_delay_hours,
       count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS after_period
FROM l GROUP BY user_id
