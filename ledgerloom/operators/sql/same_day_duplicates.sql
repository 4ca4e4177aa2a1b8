-- Same-day repeats: one user, one UTC day, equal amount and source type.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL)
SELECT user_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, amount, source_type, count(*) AS n_rows,
       min(txn_seq) AS first_txn_seq
FROM l GROUP BY ALL HAVING count(*) >= 2
