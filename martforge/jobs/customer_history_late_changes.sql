-- with: dim_customer_first_load
WITH changes AS (
    SELECT DISTINCT ON (customer_id, modified_date) *
    FROM customer_changes WHERE modified_date > TIMESTAMP '2000-01-01 00:00:00'
    ORDER BY customer_id, modified_date, change_id DESC
), states AS (
    SELECT customer_pk, customer_name, email, city, state, country, TIMESTAMP '2000-01-01 00:00:00' AS start_date
    FROM dim_customer_first_load
    UNION ALL
    SELECT c.customer_id,
           regexp_replace(coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
           nullif(c.email, ''), nullif(c.city, ''), p.name, p.country_name, c.modified_date
    FROM changes c
    JOIN dim_customer_first_load d ON d.customer_pk = c.customer_id
    LEFT JOIN state_provinces p ON p.state_province_id = c.state_province_id
), begun AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_pk ORDER BY start_date)
    QUALIFY row_number() OVER w = 1
         OR (customer_name, email, city, state, country)
            IS DISTINCT FROM lag((customer_name, email, city, state, country)) OVER w
)
SELECT *, lead(start_date) OVER w AS end_date, lead(start_date) OVER w IS NULL AS is_current
FROM begun WINDOW w AS (PARTITION BY customer_pk ORDER BY start_date)
