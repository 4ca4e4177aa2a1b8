WITH r AS (SELECT DISTINCT user_id, txn_seq, date_trunc('month', "timestamp") AS m, coalesce(amount, 0) AS a,
             coalesce(is_income, false) AS inc, source_type AS s, risk_flag AS f
           FROM ledger WHERE upper(trim(currency)) = 'GBP'
             AND "timestamp" >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
x AS (SELECT user_id, m, sum(CASE WHEN inc THEN a ELSE 0 END) AS i, sum(CASE WHEN NOT inc AND a < 0 THEN -a ELSE 0 END) AS sp,
        sum(CASE WHEN NOT inc AND a < 0 AND s = 'dd' THEN -a ELSE 0 END) AS b,
        sum(CASE WHEN NOT inc AND a < 0 AND f = 'gambling' THEN -a ELSE 0 END) AS g,
        count(*) FILTER (f IN ('overdraft_fee', 'bounced_dd')) AS n FROM r GROUP BY ALL)
SELECT user_id, sum(i)::DOUBLE / 6, sum(b)::DOUBLE / 6, (sum(sp) - sum(b))::DOUBLE / 6, (sum(i) - sum(sp))::DOUBLE / 6,
  CASE WHEN count(*) < 6 THEN least(min(i), 0) ELSE min(i) END, CASE WHEN count(*) < 6 THEN least(min(i - sp), 0) ELSE min(i - sp) END,
  sum(g), sum(n)::BIGINT
FROM x GROUP BY user_id
