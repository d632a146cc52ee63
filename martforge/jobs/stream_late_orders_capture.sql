WITH o AS (SELECT DISTINCT ON (sales_order_id) sales_order_id, order_date, modified_date FROM order_headers WHERE order_date IS NOT NULL),
m AS (SELECT modified_date, max(order_date) AS latest FROM o GROUP BY modified_date),
p AS (SELECT modified_date, max(latest) OVER (ORDER BY modified_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m)
SELECT o.sales_order_id, o.order_date, o.modified_date, coalesce(o.order_date < p.before, false) AS late
FROM o JOIN p ON p.modified_date = o.modified_date
