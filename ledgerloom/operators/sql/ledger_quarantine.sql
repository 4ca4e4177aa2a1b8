-- Sorted broken-rule list per distinct row.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
r AS (SELECT user_id, txn_seq, list_sort(list_filter([
  CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('CREDIT', 'DEBIT') THEN 'bad_type' END,
  CASE WHEN (transaction_type = 'CREDIT' AND amount < 0) OR (transaction_type = 'DEBIT' AND amount > 0) THEN 'sign_mismatch' END,
  CASE WHEN currency IS NULL OR currency NOT IN ('GBP', 'USD', 'EUR') THEN 'bad_currency' END,
  CASE WHEN timestamp IS NULL OR had_zone IS NOT TRUE THEN 'bad_timestamp' END,
  CASE WHEN source_type IS NULL OR source_type NOT IN ('platform', 'agency', 'tuition', 'govt', 'refund', 'dd', 'pos', 'atm', 'cash_deposit', 'cheque', 'p2p', 'fraud_like') THEN 'bad_source_type' END,
  CASE WHEN risk_flag IS NOT NULL AND risk_flag NOT IN ('gambling', 'unexplained inflow', 'synthetic_loop', 'fraud_like', 'overdraft_fee', 'bounced_dd') THEN 'bad_risk_flag' END,
  CASE WHEN amount IS NULL THEN 'null_amount' END], lambda x: x IS NOT NULL)) AS reasons FROM l)
SELECT user_id, txn_seq, len(reasons) > 0 AS quarantined, reasons FROM r
