WITH v AS (
    SELECT DISTINCT value FROM (
        SELECT subtotal AS value FROM header_extract_text UNION ALL
        SELECT taxamt FROM header_extract_text UNION ALL
        SELECT freight FROM header_extract_text UNION ALL
        SELECT totaldue FROM header_extract_text)
), t AS (SELECT value, regexp_replace(value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM v)
SELECT value,
       CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(s AS DECIMAL(18,4)) END AS result
FROM t
