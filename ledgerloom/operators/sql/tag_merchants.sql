-- Merchant of card spend and refunds: the longest counterparty contained in the text.
WITH l AS (SELECT user_id, txn_seq, CASE WHEN source_type IN ('pos', 'refund') THEN regexp_replace(upper(description_raw), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') END AS n,
                  row_number() OVER () AS rid FROM ledger),
m AS (SELECT *, regexp_replace(upper(counterparty), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') AS p FROM merchants),
b AS (SELECT l.rid, m.merchant_name, m.mcc, m.category FROM l JOIN m ON contains(l.n, m.p) AND m.p <> ''
      QUALIFY row_number() OVER (PARTITION BY l.rid ORDER BY length(m.p) DESC, m.counterparty) = 1)
SELECT l.user_id, l.txn_seq, b.merchant_name AS tagged_name, b.mcc AS tagged_mcc, b.category FROM l LEFT JOIN b USING (rid)
