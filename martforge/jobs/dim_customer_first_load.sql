-- with: dedupe_by_key
SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id AS customer_pk, customer_name,
       nullif(email, '') AS email, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country,
       TIMESTAMP '2027-01-01 00:00:00' AS start_date, CAST(NULL AS TIMESTAMP) AS end_date, true AS is_current
FROM dedupe_by_key
