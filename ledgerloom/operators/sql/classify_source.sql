-- Source type and income flag derived from raw text and sign.
WITH l AS (SELECT user_id, txn_seq, amount, regexp_replace(upper(coalesce(description_raw, '')), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') AS n FROM ledger),
s AS (SELECT user_id, txn_seq, amount, CASE
  WHEN amount > 0 THEN CASE WHEN regexp_matches(n, 'REFUND|RFND|RETURN') THEN 'refund' WHEN regexp_matches(n, 'TUITION|LESSONS') THEN 'tuition'
    WHEN regexp_matches(n, 'GOVPAY|LOCALAUTH|REVENUEOFFICE') THEN 'govt' WHEN regexp_matches(n, 'CASHDEP|CSHDEPOSIT') THEN 'cash_deposit'
    WHEN regexp_matches(n, 'CHQ|CHEQUE') THEN 'cheque' WHEN regexp_matches(n, 'PAYROLL|SALARY|WAGES|BACS') THEN 'agency'
    WHEN regexp_matches(n, 'PAYOUT|PAY') THEN 'platform' ELSE 'p2p' END
  WHEN amount < 0 THEN CASE WHEN regexp_matches(n, 'FEE|CHARGE') THEN NULL WHEN starts_with(n, 'DD') OR starts_with(n, 'DIRECTDEBIT') THEN 'dd'
    WHEN regexp_matches(n, 'ATM|CASHWDL') THEN 'atm' WHEN regexp_matches(n, 'POS|CARDPAYMENT|CONTACTLESS') THEN 'pos' ELSE 'p2p' END END AS st FROM l)
SELECT user_id, txn_seq, st AS source_type_derived,
       coalesce(amount > 0 AND st IN ('platform', 'agency', 'tuition', 'govt', 'cheque', 'cash_deposit'), false) AS is_income_derived FROM s
