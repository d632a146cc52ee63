WITH o AS (SELECT DISTINCT ON (sales_order_id) * FROM order_headers WHERE order_date IS NOT NULL)
SELECT CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS orders,
       count(*) FILTER (WHERE online_order_flag IS TRUE) AS online_orders,
       CAST(sum(total_due) AS DECIMAL(28,4)) AS total_due
FROM o GROUP BY 1
