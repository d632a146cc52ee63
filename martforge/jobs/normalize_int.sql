WITH v AS (
    SELECT DISTINCT value FROM (
        SELECT order_id AS value FROM header_extract_text UNION ALL
        SELECT customer_id FROM header_extract_text UNION ALL
        SELECT store_id FROM header_extract_text UNION ALL
        SELECT sales_person_id FROM header_extract_text UNION ALL
        SELECT billtoaddressid FROM header_extract_text UNION ALL
        SELECT shiptoaddressid FROM header_extract_text)
), t AS (SELECT value, regexp_replace(value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM v)
SELECT value,
       coalesce(CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)')
                     THEN try_cast(regexp_extract(s, '^([+-]?)', 1)
                                   || coalesce(nullif(regexp_extract(s, '^[+-]?(\d*)', 1), ''), '0') AS BIGINT)
                     WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     THEN try_cast(trunc(try_cast(s AS DECIMAL(38,18))) AS BIGINT) END, 0) AS result
FROM t
