-- with: extract_products
SELECT count(*) AS rows FROM extract_products
