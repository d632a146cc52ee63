WITH v AS (
    SELECT DISTINCT value FROM (
        SELECT order_date AS value FROM header_extract_text UNION ALL
        SELECT created_at FROM header_extract_text)
), t AS (SELECT value, regexp_replace(value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM v),
p AS (
    SELECT value,
           CASE WHEN regexp_full_match(s, '\d{8}') THEN try_strptime(s, '%Y%m%d') END AS eight,
           CASE WHEN regexp_full_match(s, '-?\d+(\.\d+)?') AND abs(try_cast(s AS DECIMAL(38,18))) <= 100000
                THEN TIMESTAMP '1899-12-30 00:00:00'
                     + to_microseconds(CAST(floor(round(try_cast(s AS DECIMAL(38,18)) * 86400, 6)) AS BIGINT) * 1000000)
           END AS serial,
           CASE WHEN regexp_full_match(s, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?')
                THEN try_cast(regexp_extract(s, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 1) || ' '
                              || coalesce(nullif(regexp_extract(s, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 2), ''), '00:00')
                              || coalesce(nullif(regexp_extract(s, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 3), ''), ':00') AS TIMESTAMP)
           END AS iso,
           CASE WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4}') THEN try_strptime(s, '%m/%d/%Y') END AS us
    FROM t
)
SELECT value, coalesce(eight, serial, iso, us) AS result FROM p
