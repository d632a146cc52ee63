SELECT 'order_headers' AS table_name, sales_order_id AS key_value, count(*) AS copies,
       count(DISTINCT (sales_order_id, revision_number, order_date, online_order_flag, customer_id, sales_person_id,
                       bill_to_address_id, ship_to_address_id, sub_total, tax_amt, freight, total_due, comment,
                       modified_date)) = 1 AS identical
FROM order_headers GROUP BY sales_order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_details', sales_order_detail_id, count(*),
       count(DISTINCT (sales_order_detail_id, sales_order_id, carrier_tracking_number, order_qty, product_id, unit_price,
                       unit_price_discount, line_total, modified_date)) = 1
FROM order_details GROUP BY sales_order_detail_id HAVING count(*) > 1
