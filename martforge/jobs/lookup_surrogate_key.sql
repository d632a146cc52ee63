-- with: extract_products, extract_order_items
WITH d AS (SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id AS product_pk FROM extract_products)
SELECT i.order_detail_id, i.product_id, d.product_sk
FROM extract_order_items i LEFT JOIN d ON d.product_pk = i.product_id
