-- with: sales_mart_incremental_load
WITH headers AS (SELECT DISTINCT ON (sales_order_id) sales_order_id, order_date, modified_date FROM order_headers),
lines AS (SELECT DISTINCT ON (sales_order_detail_id) sales_order_detail_id, modified_date FROM order_details),
bookmark AS (
    SELECT max(order_date) AS last_order FROM headers
    WHERE modified_date < TIMESTAMP '2024-01-01 00:00:00' AND order_date >= TIMESTAMP '2000-01-01 00:00:00'
), runs AS (
    SELECT s.* EXCLUDE (load_run), h.order_date,
           CASE WHEN greatest(h.modified_date, l.modified_date) < TIMESTAMP '2024-01-01 00:00:00' THEN 1 ELSE 2 END AS load_run
    FROM sales_mart_incremental_load s
    JOIN headers h ON h.sales_order_id = s.sale_pk JOIN lines l ON l.sales_order_detail_id = s.order_detail_id
)
SELECT channel, order_detail_id, sale_pk, date_key, quantity, unit_price, total, load_run,
       load_run = 2 AND coalesce(order_date < last_order, FALSE) AS late
FROM runs, bookmark
