SELECT p.product_id, p.name AS product_name, s.category_name AS category, p.list_price
FROM products p
LEFT JOIN product_subcategories s ON s.product_subcategory_id = p.product_subcategory_id
WHERE p.product_id IN (
    SELECT d.product_id FROM order_details d
    WHERE d.sales_order_id IN (SELECT sales_order_id FROM order_headers WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00'))
