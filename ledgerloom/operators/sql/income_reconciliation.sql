-- Six-month GBP income per persona against stated monthly income x 6 (±15%).
WITH l AS (SELECT DISTINCT ON (user_id, txn_seq) * FROM ledger),
p AS (SELECT user_id, CASE WHEN count(DISTINCT coalesce(income_streams.average_monthly_income_in_gbp,
          income_streams.average_monthly_income_gbp)) = 1
        THEN min(coalesce(income_streams.average_monthly_income_in_gbp, income_streams.average_monthly_income_gbp)) END AS stated
      FROM personas GROUP BY user_id),
inp AS (SELECT * FROM l WHERE is_income AND timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
        AND timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
i AS (SELECT user_id,
        sum(CASE WHEN upper(trim(currency)) = 'GBP' THEN amount END) AS total,
        count(*) FILTER (WHERE currency IS NULL OR upper(trim(currency)) <> 'GBP') AS other
      FROM inp GROUP BY user_id)
SELECT p.user_id, p.stated, CAST(p.stated * 6 AS DECIMAL(18,2)) AS expected,
       CAST(coalesce(i.total, 0) AS DECIMAL(18,2)) AS income_total, coalesce(i.other, 0) AS other_currency_rows,
       CASE WHEN p.stated IS NULL THEN NULL
            ELSE 0.85 * p.stated * 6 <= coalesce(i.total, 0) AND coalesce(i.total, 0) <= 1.15 * p.stated * 6 END AS within
FROM p LEFT JOIN i USING (user_id)
