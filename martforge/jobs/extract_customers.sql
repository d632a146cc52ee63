WITH c AS (
    SELECT * FROM customer_accounts
    WHERE customer_id IN (SELECT customer_id FROM order_headers WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00')
), p AS (
    SELECT c.customer_id, pe.business_entity_id AS person_key, pe.first_name, pe.last_name,
           CASE WHEN pe.email_addresses IS NULL OR len(pe.email_addresses) = 0 THEN [NULL::VARCHAR]
                ELSE pe.email_addresses END AS emails
    FROM c LEFT JOIN persons pe ON pe.business_entity_id = c.person_id
), e AS (
    SELECT customer_id, person_key, first_name, last_name, unnest(emails) AS email FROM p
)
SELECT DISTINCT e.customer_id, e.first_name, e.last_name, e.email, ad.city, sp.name AS state,
       sp.country_name AS country
FROM e
LEFT JOIN addresses ad ON ad.business_entity_id = e.person_key
LEFT JOIN state_provinces sp ON sp.state_province_id = ad.state_province_id
