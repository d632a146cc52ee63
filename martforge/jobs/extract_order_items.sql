SELECT DISTINCT d.sales_order_id AS order_id, d.sales_order_detail_id AS order_detail_id, d.product_id,
       d.unit_price, d.order_qty, d.line_total
FROM order_details d
WHERE d.sales_order_id IN (SELECT sales_order_id FROM order_headers WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00')
