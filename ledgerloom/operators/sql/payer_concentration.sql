WITH RECURSIVE a AS (SELECT alias, canonical, upper(regexp_replace(alias, '[\s\x{00A0}\x{200B}]', '', 'g')) AS k FROM payer_aliases),
chain AS (SELECT alias, canonical AS cur, 1 AS hops FROM a UNION ALL
          SELECT c.alias, a.canonical, hops + 1 FROM chain c JOIN a ON a.alias = c.cur WHERE hops < 50),
root AS (SELECT alias, cur AS payer FROM chain WHERE cur NOT IN (SELECT alias FROM a)),
r AS (SELECT DISTINCT user_id, txn_seq, amount, upper(regexp_replace(description_raw, '[\s\x{00A0}]', '', 'g')) AS d
      FROM ledger WHERE is_income AND amount > 0 AND upper(trim(currency)) = 'GBP'
        AND "timestamp" >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
texts AS (SELECT DISTINCT d FROM r WHERE d IS NOT NULL),
hit AS (SELECT d, first(alias ORDER BY length(k) DESC, alias) AS alias FROM texts JOIN a ON k <> '' AND contains(d, k) GROUP BY d),
p AS (SELECT user_id, payer, sum(amount) AS s FROM r LEFT JOIN hit USING (d) LEFT JOIN root USING (alias) GROUP BY ALL),
t AS (SELECT user_id, sum(s) AS income, coalesce(sum(s) FILTER (payer IS NULL), 0) AS unresolved, count(payer) AS payers,
        first(payer ORDER BY s DESC, payer) FILTER (payer IS NOT NULL) AS top, max(s) FILTER (payer IS NOT NULL) AS top_s FROM p GROUP BY user_id)
SELECT user_id, income, unresolved, payers, top, top_s, top_s::DOUBLE / income::DOUBLE FROM t
