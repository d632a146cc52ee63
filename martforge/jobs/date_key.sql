SELECT DISTINCT sales_order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key FROM order_headers
