SELECT business_entity_id AS salesperson_id, first_name AS "FirstName", last_name AS "LastName"
FROM sales_staff
WHERE business_entity_id IN (SELECT sales_person_id FROM order_headers WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00')
