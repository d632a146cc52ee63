SELECT DISTINCT a.store_id, s.name AS store_name, t.name AS territory
FROM order_headers h
LEFT JOIN customer_accounts a ON a.customer_id = h.customer_id
LEFT JOIN stores s ON s.business_entity_id = a.store_id
LEFT JOIN sales_territories t ON t.territory_id = a.territory_id
WHERE h.order_date >= TIMESTAMP '2000-01-01 00:00:00'
