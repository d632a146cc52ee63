SELECT * FROM order_headers WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00'
