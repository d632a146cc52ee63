WITH v AS (SELECT DISTINCT online_order AS value FROM header_extract_text),
t AS (SELECT value, lower(regexp_replace(value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s FROM v)
SELECT value,
       CASE WHEN s IN ('1', 't', 'true', 'yes', 'y') THEN true
            WHEN s IN ('0', 'f', 'false', 'no', 'n') THEN false END AS result
FROM t
