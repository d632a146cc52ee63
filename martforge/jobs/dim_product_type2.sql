-- with: extract_products
WITH states AS (
    SELECT product_id, TIMESTAMP '2000-01-01 00:00:00' AS start_date, category AS product_category, list_price
    FROM extract_products
    UNION ALL
    SELECT c.product_id, c.modified_date, s.category_name, c.list_price
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, modified_date ORDER BY change_id DESC) AS place
          FROM product_changes WHERE modified_date > TIMESTAMP '2000-01-01 00:00:00') c
    LEFT JOIN product_subcategories s ON s.product_subcategory_id = c.product_subcategory_id
    WHERE c.place = 1 AND c.product_id IN (SELECT product_id FROM extract_products)),
marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(product_category) OVER w IS DISTINCT FROM product_category
              OR lag(list_price) OVER w IS DISTINCT FROM list_price AS starts
    FROM states WINDOW w AS (PARTITION BY product_id ORDER BY start_date)),
versions AS (
    SELECT product_id, start_date, product_category, list_price,
           lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS end_date
    FROM marked WHERE starts)
SELECT row_number() OVER (ORDER BY v.product_id, v.start_date) AS product_sk, v.product_id AS product_pk, p.product_name,
       v.product_category, v.list_price, v.start_date, v.end_date, v.end_date IS NULL AS is_current
FROM versions v JOIN extract_products p ON p.product_id = v.product_id
