SELECT DISTINCT sales_order_id, order_date, modified_date,
       CAST(floor(epoch_us(modified_date - order_date) / 86400000000) AS INTEGER) AS days_late
FROM order_headers
WHERE order_date < TIMESTAMP '2024-01-01 00:00:00' AND modified_date >= TIMESTAMP '2024-01-01 00:00:00'
