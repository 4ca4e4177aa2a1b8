-- Rows and money per user and stored currency.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger)
SELECT user_id, currency, count(*) AS n, CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS credits,
       CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS debits,
       coalesce(currency IN ('GBP', 'USD', 'EUR'), false) AS valid
FROM l GROUP BY user_id, currency
