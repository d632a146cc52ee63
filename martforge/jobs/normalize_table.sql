WITH t AS (
    SELECT *,
        regexp_replace(order_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_order_id,
        regexp_replace(order_date, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_order_date,
        regexp_replace(online_order, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_online_order,
        regexp_replace(customer_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_customer_id,
        regexp_replace(store_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_store_id,
        regexp_replace(sales_person_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_sales_person_id,
        regexp_replace(billtoaddressid, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_billtoaddressid,
        regexp_replace(shiptoaddressid, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_shiptoaddressid,
        regexp_replace(subtotal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_subtotal,
        regexp_replace(taxamt, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_taxamt,
        regexp_replace(freight, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_freight,
        regexp_replace(totaldue, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_totaldue,
        regexp_replace(created_at, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_created_at
    FROM header_extract_text
)
SELECT
       coalesce(CASE WHEN regexp_full_match(s_order_id, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(regexp_extract(s_order_id, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(s_order_id, '^[+-]?(\d*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(s_order_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(s_order_id AS DECIMAL(38,18))) AS BIGINT) END, 0) AS order_id,
       coalesce(CASE WHEN regexp_full_match(s_order_date, '\d{8}') THEN try_strptime(s_order_date, '%Y%m%d') END, CASE WHEN regexp_full_match(s_order_date, '-?\d+(\.\d+)?') AND abs(try_cast(s_order_date AS DECIMAL(38,18))) <= 100000 THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(floor(round(try_cast(s_order_date AS DECIMAL(38,18)) * 86400, 6)) AS BIGINT) * 1000000) END, CASE WHEN regexp_full_match(s_order_date, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?') THEN try_cast(regexp_extract(s_order_date, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 1) || ' ' || coalesce(nullif(regexp_extract(s_order_date, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 2), ''), '00:00') || coalesce(nullif(regexp_extract(s_order_date, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 3), ''), ':00') AS TIMESTAMP) END, CASE WHEN regexp_full_match(s_order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(s_order_date, '%m/%d/%Y') END) AS order_date,
       CASE WHEN lower(s_online_order) IN ('1', 't', 'true', 'yes', 'y') THEN true WHEN lower(s_online_order) IN ('0', 'f', 'false', 'no', 'n') THEN false END AS online_order,
       coalesce(CASE WHEN regexp_full_match(s_customer_id, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(regexp_extract(s_customer_id, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(s_customer_id, '^[+-]?(\d*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(s_customer_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(s_customer_id AS DECIMAL(38,18))) AS BIGINT) END, 0) AS customer_id,
       coalesce(CASE WHEN regexp_full_match(s_store_id, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(regexp_extract(s_store_id, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(s_store_id, '^[+-]?(\d*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(s_store_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(s_store_id AS DECIMAL(38,18))) AS BIGINT) END, 0) AS store_id,
       coalesce(CASE WHEN regexp_full_match(s_sales_person_id, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(regexp_extract(s_sales_person_id, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(s_sales_person_id, '^[+-]?(\d*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(s_sales_person_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(s_sales_person_id AS DECIMAL(38,18))) AS BIGINT) END, 0) AS sales_person_id,
       coalesce(CASE WHEN regexp_full_match(s_billtoaddressid, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(regexp_extract(s_billtoaddressid, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(s_billtoaddressid, '^[+-]?(\d*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(s_billtoaddressid, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(s_billtoaddressid AS DECIMAL(38,18))) AS BIGINT) END, 0) AS billtoaddressid,
       coalesce(CASE WHEN regexp_full_match(s_shiptoaddressid, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(regexp_extract(s_shiptoaddressid, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(s_shiptoaddressid, '^[+-]?(\d*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(s_shiptoaddressid, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(s_shiptoaddressid AS DECIMAL(38,18))) AS BIGINT) END, 0) AS shiptoaddressid,
       CASE WHEN regexp_full_match(s_subtotal, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(s_subtotal AS DECIMAL(18,4)) END AS subtotal,
       CASE WHEN regexp_full_match(s_taxamt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(s_taxamt AS DECIMAL(18,4)) END AS taxamt,
       CASE WHEN regexp_full_match(s_freight, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(s_freight AS DECIMAL(18,4)) END AS freight,
       CASE WHEN regexp_full_match(s_totaldue, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(s_totaldue AS DECIMAL(18,4)) END AS totaldue,
       coalesce(CASE WHEN regexp_full_match(s_created_at, '\d{8}') THEN try_strptime(s_created_at, '%Y%m%d') END, CASE WHEN regexp_full_match(s_created_at, '-?\d+(\.\d+)?') AND abs(try_cast(s_created_at AS DECIMAL(38,18))) <= 100000 THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(floor(round(try_cast(s_created_at AS DECIMAL(38,18)) * 86400, 6)) AS BIGINT) * 1000000) END, CASE WHEN regexp_full_match(s_created_at, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?') THEN try_cast(regexp_extract(s_created_at, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 1) || ' ' || coalesce(nullif(regexp_extract(s_created_at, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 2), ''), '00:00') || coalesce(nullif(regexp_extract(s_created_at, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?', 3), ''), ':00') AS TIMESTAMP) END, CASE WHEN regexp_full_match(s_created_at, '\d{2}/\d{2}/\d{4}') THEN try_strptime(s_created_at, '%m/%d/%Y') END) AS created_at
FROM t
