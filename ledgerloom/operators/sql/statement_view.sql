-- Label-free statement rows.
SELECT timestamp, amount, transaction_type, currency, description_raw, user_id FROM ledger
