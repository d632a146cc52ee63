-- with: extract_products
SELECT * FROM extract_products
