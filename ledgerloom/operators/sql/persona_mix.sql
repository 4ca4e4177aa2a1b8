-- Distinct users per age band, location and income type.
WITH b AS (SELECT DISTINCT 'age_band' AS dimension, CASE WHEN age IS NULL OR age < 18 THEN 'unknown' WHEN age <= 24 THEN '18-24'
             WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END AS value, user_id FROM personas),
l AS (SELECT DISTINCT 'location', coalesce(regexp_replace(location, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), 'unknown'), user_id FROM personas),
o AS (SELECT user_id, unnest(occupations) AS occ FROM personas),
t AS (SELECT DISTINCT 'income_type', k.income_type, o.user_id FROM o JOIN income_keywords k ON contains(lower(o.occ), lower(k.keyword)))
SELECT dimension, value, count(*) AS n_users FROM (SELECT * FROM b UNION ALL SELECT * FROM l UNION ALL SELECT * FROM t) GROUP BY ALL
