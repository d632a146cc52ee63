WITH v AS (
    SELECT DISTINCT value FROM (
        SELECT order_date AS value FROM header_extract_text UNION ALL
        SELECT created_at FROM header_extract_text)
), t AS (SELECT value, regexp_replace(value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM v)
SELECT value,
       CASE WHEN abs(try_cast(s AS DECIMAL(38,18))) <= 100000
            THEN TIMESTAMP '1899-12-30 00:00:00'
                 + to_microseconds(CAST(round(try_cast(s AS DECIMAL(38,18)) * 86400000000) AS BIGINT))
       END AS result
FROM t
WHERE regexp_full_match(s, '-?\d+(\.\d+)?')
