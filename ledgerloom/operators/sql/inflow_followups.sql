-- Onward debits 24-120 h after each suspicious inflow, same user.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger WHERE timestamp IS NOT NULL),
i AS (SELECT * FROM l WHERE amount > 0 AND risk_flag IN ('unexplained inflow', 'fraud_like')),
d AS (SELECT * FROM l WHERE amount < 0 AND source_type IN ('atm', 'pos', 'p2p'))
SELECT i.user_id, i.txn_seq, i.timestamp, i.amount, i.risk_flag, count(d.txn_seq) AS n_followups,
       count(d.txn_seq) >= 2 AS at_least_2, count(d.txn_seq) BETWEEN 2 AND 3 AS two_to_three
FROM i LEFT JOIN d ON d.user_id = i.user_id AND d.timestamp >= i.timestamp + INTERVAL 24 HOUR
     AND d.timestamp <= i.timestamp + INTERVAL 120 HOUR
GROUP BY i.user_id, i.txn_seq, i.timestamp, i.amount, i.risk_flag
