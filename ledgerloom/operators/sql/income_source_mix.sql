-- In-period GBP income per user and source type with its share.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE is_income AND upper(trim(currency)) = 'GBP'
           AND timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
a AS (SELECT user_id, source_type, count(*) AS n, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM l GROUP BY ALL)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY user_id) <> 0
               THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY user_id) AS DOUBLE) END AS share FROM a
