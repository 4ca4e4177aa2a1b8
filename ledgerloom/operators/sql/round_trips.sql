-- One-to-one transfer-in / quick transfer-out pairs.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE source_type = 'p2p' AND timestamp IS NOT NULL),
c AS (SELECT * FROM l WHERE amount > 0), d AS (SELECT * FROM l WHERE amount < 0),
cand AS (SELECT c.user_id, c.txn_seq AS credit_seq, d.txn_seq AS debit_seq, c.amount AS credit_amount, d.amount AS debit_amount,
           c.timestamp AS cts, d.timestamp AS dts
         FROM c JOIN d ON c.user_id = d.user_id AND d.timestamp > c.timestamp AND d.timestamp <= c.timestamp + INTERVAL 48 HOUR
              AND 0.95 * c.amount <= -d.amount AND -d.amount <= 1.05 * c.amount),
f AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY user_id, credit_seq ORDER BY dts, debit_seq) = 1),
k AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY user_id, debit_seq ORDER BY cts, credit_seq) = 1)
SELECT user_id, credit_seq, debit_seq, credit_amount, debit_amount, (epoch_us(dts) - epoch_us(cts)) / 3600000000.0 AS gap_hours FROM k
