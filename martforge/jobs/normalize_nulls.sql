WITH v AS (
    SELECT DISTINCT value FROM (
        SELECT order_id AS value FROM header_extract_text UNION ALL
        SELECT order_date FROM header_extract_text UNION ALL
        SELECT online_order FROM header_extract_text UNION ALL
        SELECT customer_id FROM header_extract_text UNION ALL
        SELECT store_id FROM header_extract_text UNION ALL
        SELECT sales_person_id FROM header_extract_text UNION ALL
        SELECT billtoaddressid FROM header_extract_text UNION ALL
        SELECT shiptoaddressid FROM header_extract_text UNION ALL
        SELECT subtotal FROM header_extract_text UNION ALL
        SELECT taxamt FROM header_extract_text UNION ALL
        SELECT freight FROM header_extract_text UNION ALL
        SELECT totaldue FROM header_extract_text UNION ALL
        SELECT created_at FROM header_extract_text)
), t AS (SELECT value, CASE WHEN value IS NULL OR value = '\N' THEN NULL ELSE value END AS as_value FROM v)
SELECT value, as_value, coalesce(as_value, '\N') AS as_marker FROM t
