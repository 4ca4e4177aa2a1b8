-- Answer bodies with Markdown fences removed.
WITH t AS (SELECT request_id, created_at, regexp_replace(coalesce(content, ''), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS b FROM model_responses),
f AS (SELECT request_id, created_at, regexp_replace(regexp_replace(b, '^```(json)?', ''), '`+$', '') AS b FROM t)
SELECT request_id, created_at, regexp_replace(b, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS body FROM f
