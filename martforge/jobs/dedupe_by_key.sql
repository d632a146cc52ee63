-- with: extract_customers
WITH n AS (
    SELECT customer_id,
           regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS customer_name,
           email, city, state, country
    FROM extract_customers
), r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS LAST, email ASC NULLS LAST,
                                 city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST) AS rn
    FROM n
)
SELECT customer_id, customer_name, email, city, state, country FROM r WHERE rn = 1
