-- Persona rule violations: missing fields, income outside the focus band, bad event types.
WITH p AS (SELECT *, coalesce(income_streams.average_monthly_income_in_gbp, income_streams.average_monthly_income_gbp) AS inc FROM personas),
v AS (
  SELECT user_id, 'missing:full_name' AS rule, 'error' AS severity FROM p WHERE full_name IS NULL OR regexp_replace(full_name, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') = ''
  UNION ALL SELECT user_id, 'missing:age', 'error' FROM p WHERE age IS NULL
  UNION ALL SELECT user_id, 'missing:gender', 'error' FROM p WHERE gender IS NULL OR regexp_replace(gender, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') = ''
  UNION ALL SELECT user_id, 'missing:location', 'error' FROM p WHERE location IS NULL OR regexp_replace(location, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') = ''
  UNION ALL SELECT user_id, 'missing:ethnicity', 'error' FROM p WHERE ethnicity IS NULL OR regexp_replace(ethnicity, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') = ''
  UNION ALL SELECT user_id, 'missing:occupations', 'error' FROM p WHERE occupations IS NULL
  UNION ALL SELECT user_id, 'missing:persona_summary', 'error' FROM p WHERE persona_summary IS NULL OR regexp_replace(persona_summary, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]', '', 'g') = ''
  UNION ALL SELECT user_id, 'missing:income_streams', 'error' FROM p WHERE income_streams IS NULL
  UNION ALL SELECT user_id, 'missing:expense_behavior', 'error' FROM p WHERE expense_behavior IS NULL
  UNION ALL SELECT user_id, 'missing:average_monthly_income_in_gbp', 'error' FROM p WHERE inc IS NULL
  UNION ALL SELECT user_id, 'income_out_of_band', 'warning' FROM p WHERE inc < 2500.00 OR inc > 6000.00
  UNION ALL SELECT user_id, 'bad_event_type', 'error' FROM p
    WHERE len(list_filter(income_streams.income_events_last_6_months, lambda e: e.type IS NULL OR e.type NOT IN ('BACS', 'FPS', 'CHQ', 'CASH'))) > 0)
SELECT DISTINCT user_id, rule, severity FROM v
