-- with: extract_customers
SELECT customer_id, count(*) AS rows, count(DISTINCT email) AS emails, count(DISTINCT city) AS cities
FROM extract_customers GROUP BY customer_id HAVING count(*) > 1
