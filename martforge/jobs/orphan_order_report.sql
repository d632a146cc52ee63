SELECT 'header_without_lines' AS kind, sales_order_id, CAST(0 AS BIGINT) AS lines
FROM (SELECT DISTINCT sales_order_id FROM order_headers WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00') q
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_details WHERE sales_order_id IS NOT NULL)
UNION ALL
SELECT 'lines_without_header' AS kind, sales_order_id, count(DISTINCT sales_order_detail_id) AS lines
FROM order_details
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_headers WHERE sales_order_id IS NOT NULL)
GROUP BY sales_order_id
