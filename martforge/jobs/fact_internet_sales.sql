-- with: extract_order_headers, extract_order_items, extract_products, dim_customer_first_load
WITH dp AS (SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id AS product_pk FROM extract_products),
f AS (
    SELECT h.order_id AS sale_pk, i.order_detail_id, CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) AS date_key,
           dc.customer_sk, dp.product_sk, i.order_qty AS quantity, i.unit_price, h.subtotal, h.taxamt AS tax,
           h.freight, h.totaldue AS total
    FROM extract_order_items i
    JOIN extract_order_headers h ON h.order_id = i.order_id
    LEFT JOIN dp ON dp.product_pk = i.product_id
    LEFT JOIN dim_customer_first_load dc ON dc.customer_pk = h.customer_id AND dc.is_current
    WHERE h.online_order IS TRUE
)
SELECT row_number() OVER (ORDER BY sale_pk, order_detail_id) AS sale_sk, f.*, TIMESTAMP '2027-01-01 00:00:00' AS load_ts
FROM f
