-- In-period credits from listed employers versus payroll-like credits from unlisted payers.
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
users AS (SELECT DISTINCT user_id FROM personas WHERE user_id IN (SELECT user_id FROM l)),
stems AS (SELECT DISTINCT user_id, upper(regexp_replace(split_part(e, ' - ', 1), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g')) AS stem
          FROM (SELECT user_id, unnest(income_streams.employers_last_6_months) AS e FROM personas) WHERE e IS NOT NULL),
c AS (SELECT user_id, txn_seq, amount, regexp_replace(upper(description_raw), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') AS norm
      FROM l WHERE amount > 0 AND timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
m AS (SELECT c.*, EXISTS (SELECT 1 FROM stems s WHERE s.user_id = c.user_id AND s.stem <> '' AND contains(c.norm, s.stem)) AS listed FROM c),
a AS (SELECT user_id, sum(amount) FILTER (WHERE listed) AS fe,
        sum(amount) FILTER (WHERE NOT listed AND regexp_matches(norm, 'PAYROLL|SALARY|WAGES')) AS pu,
        count(*) FILTER (WHERE NOT listed AND regexp_matches(norm, 'PAYROLL|SALARY|WAGES')) AS nu FROM m GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(fe, 0) AS DECIMAL(18,2)) AS from_employers, CAST(coalesce(pu, 0) AS DECIMAL(18,2)) AS payroll_unlisted,
       coalesce(nu, 0) AS n_unlisted FROM users u LEFT JOIN a USING (user_id)
