-- Required scenario counts per ledger user.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
a AS (SELECT user_id,
  count(*) FILTER (WHERE source_type = 'cash_deposit') AS cash_in, count(*) FILTER (WHERE source_type = 'atm') AS cash_out,
  count(*) FILTER (WHERE source_type = 'refund') AS refunds, count(*) FILTER (WHERE risk_flag = 'overdraft_fee') AS fees,
  count(*) FILTER (WHERE risk_flag = 'bounced_dd') AS returned_dd,
  count(*) FILTER (WHERE risk_flag IN ('unexplained inflow', 'fraud_like')) AS suspicious,
  count(*) FILTER (WHERE risk_flag = 'gambling') AS gambling, count(*) FILTER (WHERE risk_flag = 'synthetic_loop') AS loops
  FROM l GROUP BY user_id)
SELECT *, CAST((cash_in = 0)::INT + (cash_out = 0)::INT + (refunds = 0)::INT + (fees = 0)::INT + (returned_dd = 0)::INT
   + (suspicious = 0)::INT + (gambling = 0)::INT + (loops = 0)::INT AS INTEGER) AS missing,
   (cash_in = 0)::INT + (cash_out = 0)::INT + (refunds = 0)::INT + (fees = 0)::INT + (returned_dd = 0)::INT
   + (suspicious = 0)::INT + (gambling = 0)::INT + (loops = 0)::INT = 0 AS covered_all
FROM a
