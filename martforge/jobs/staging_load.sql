-- with: extract_order_headers
SELECT * FROM extract_order_headers
