-- Latest loaded row per transaction key.
SELECT user_id, txn_seq, timestamp, amount, transaction_type, currency, description_raw, risk_flag, source_type, is_income, loaded_at
FROM ledger QUALIFY row_number() OVER (PARTITION BY user_id, txn_seq ORDER BY loaded_at DESC) = 1
