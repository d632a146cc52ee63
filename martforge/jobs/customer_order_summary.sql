WITH o AS (SELECT DISTINCT ON (sales_order_id) * FROM order_headers WHERE order_date IS NOT NULL)
SELECT o.customer_id, min(o.order_date) AS first_order, max(o.order_date) AS last_order, count(*) AS orders,
       count(*) FILTER (WHERE o.online_order_flag IS TRUE) AS online_orders,
       CAST(sum(o.total_due) AS DECIMAL(28,4)) AS total_due,
       bool_or(a.customer_id IS NOT NULL) AS known
FROM o LEFT JOIN customer_accounts a ON a.customer_id = o.customer_id
GROUP BY o.customer_id
