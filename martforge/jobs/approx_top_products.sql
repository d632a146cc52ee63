WITH l AS (SELECT DISTINCT sales_order_detail_id, product_id FROM order_details),
c AS (SELECT product_id, count(*) AS lines FROM l GROUP BY product_id)
SELECT product_id, CAST(lines AS DOUBLE) AS lines FROM c
WHERE lines >= 0.01 * (SELECT count(DISTINCT sales_order_detail_id) FROM order_details)
