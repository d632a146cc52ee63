-- with: extract_order_items
WITH r AS (
    SELECT product_id, CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue, count(*) AS lines
    FROM extract_order_items GROUP BY product_id
), k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS rnk FROM r)
SELECT CAST(k.rnk AS INTEGER) AS rank, k.product_id, p.name AS product_name, k.revenue, k.lines
FROM k LEFT JOIN products p ON p.product_id = k.product_id
WHERE k.rnk <= 10
