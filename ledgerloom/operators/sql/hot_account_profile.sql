-- The 20 accounts with most distinct rows.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
a AS (SELECT user_id, count(*) AS n_rows, count(DISTINCT CAST(timestamp AT TIME ZONE 'UTC' AS DATE)) AS active_days FROM l GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, user_id) AS INTEGER) AS rank, user_id, n_rows, active_days,
       n_rows / (SELECT count(*) FROM l)::DOUBLE AS share
FROM a ORDER BY n_rows DESC, user_id LIMIT 20
