-- One audit row per persona: volume, income, spend and follow-up checks and how many passed.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
p AS (SELECT user_id, CASE WHEN count(DISTINCT coalesce(income_streams.average_monthly_income_in_gbp,
          income_streams.average_monthly_income_gbp)) = 1
        THEN min(coalesce(income_streams.average_monthly_income_in_gbp, income_streams.average_monthly_income_gbp)) END AS stated
      FROM personas GROUP BY user_id),
g AS (SELECT * FROM l WHERE upper(trim(currency)) = 'GBP' AND timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
i AS (SELECT user_id, coalesce(sum(amount) FILTER (WHERE is_income), 0) AS income,
             coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS spend FROM g GROUP BY user_id),
n AS (SELECT user_id, count(*) AS n FROM l GROUP BY user_id),
t AS (SELECT * FROM l WHERE timestamp IS NOT NULL),
f AS (SELECT x.user_id, x.txn_seq, count(d.txn_seq) AS k
      FROM t x LEFT JOIN t d ON d.user_id = x.user_id AND d.amount < 0 AND d.source_type IN ('atm', 'pos', 'p2p')
           AND d.timestamp >= x.timestamp + INTERVAL 24 HOUR AND d.timestamp <= x.timestamp + INTERVAL 120 HOUR
      WHERE x.amount > 0 AND x.risk_flag IN ('unexplained inflow', 'fraud_like') GROUP BY x.user_id, x.txn_seq),
fu AS (SELECT user_id, bool_and(k BETWEEN 2 AND 3) AS ok FROM f GROUP BY user_id),
s AS (SELECT p.user_id, coalesce(n.n, 0) BETWEEN 60 AND 150 AS volume_ok,
        CASE WHEN p.stated IS NULL THEN NULL
             ELSE 0.85 * p.stated * 6 <= coalesce(i.income, 0) AND coalesce(i.income, 0) <= 1.15 * p.stated * 6 END AS income_ok,
        CASE WHEN coalesce(i.income, 0) > 0 THEN 0.70 * i.income <= i.spend AND i.spend <= 0.90 * i.income END AS spend_ok,
        coalesce(fu.ok, true) AS followups_ok
      FROM p LEFT JOIN i USING (user_id) LEFT JOIN n USING (user_id) LEFT JOIN fu USING (user_id))
SELECT *, CAST(coalesce(volume_ok, false)::INT + coalesce(income_ok, false)::INT + coalesce(spend_ok, false)::INT
               + coalesce(followups_ok, false)::INT AS INTEGER) AS passed FROM s
