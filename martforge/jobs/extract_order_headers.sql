WITH h AS (
    SELECT DISTINCT ON (sales_order_id) *
    FROM order_headers
    WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00'
)
SELECT h.sales_order_id AS order_id, h.order_date, h.online_order_flag AS online_order, h.customer_id,
       a.store_id, h.sales_person_id, h.bill_to_address_id AS billtoaddressid,
       h.ship_to_address_id AS shiptoaddressid, h.sub_total AS subtotal, h.tax_amt AS taxamt, h.freight,
       h.total_due AS totaldue, date_trunc('second', h.modified_date) AS created_at
FROM h LEFT JOIN customer_accounts a ON a.customer_id = h.customer_id
