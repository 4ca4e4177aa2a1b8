-- Broken transaction rules per distinct ledger row.
WITH l AS (SELECT * FROM ledger),
r AS (
  SELECT user_id, txn_seq, 'bad_type' AS rule FROM l WHERE transaction_type IS NULL OR transaction_type NOT IN ('CREDIT', 'DEBIT')
  UNION ALL SELECT user_id, txn_seq, 'sign_mismatch' FROM l WHERE (transaction_type = 'CREDIT' AND amount < 0) OR (transaction_type = 'DEBIT' AND amount > 0)
  UNION ALL SELECT user_id, txn_seq, 'bad_currency' FROM l WHERE currency IS NULL OR currency NOT IN ('GBP', 'USD', 'EUR')
  UNION ALL SELECT user_id, txn_seq, 'bad_timestamp' FROM l WHERE timestamp IS NULL OR had_zone IS NOT TRUE
  UNION ALL SELECT user_id, txn_seq, 'raw_not_upper' FROM l WHERE description_raw IS NULL OR description_raw <> upper(description_raw)
  UNION ALL SELECT user_id, txn_seq, 'missing_merchant' FROM l WHERE source_type = 'pos' AND (merchant_name IS NULL OR trim(merchant_name) = '')
  UNION ALL SELECT user_id, txn_seq, 'bad_risk_flag' FROM l WHERE risk_flag IS NOT NULL AND risk_flag NOT IN ('gambling', 'unexplained inflow', 'synthetic_loop', 'fraud_like', 'overdraft_fee', 'bounced_dd')
  UNION ALL SELECT user_id, txn_seq, 'bad_source_type' FROM l WHERE source_type IS NULL OR source_type NOT IN ('platform', 'agency', 'tuition', 'govt', 'refund', 'dd', 'pos', 'atm', 'cash_deposit', 'cheque', 'p2p', 'fraud_like'))
SELECT DISTINCT user_id, txn_seq, rule FROM r
