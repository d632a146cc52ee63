-- with: extract_resellers
WITH r AS (
    SELECT store_id, store_name, territory,
           row_number() OVER (PARTITION BY store_id ORDER BY store_name ASC NULLS LAST, territory ASC NULLS LAST) AS rn
    FROM extract_resellers WHERE store_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY store_id) AS reseller_sk, store_id AS reseller_pk, store_name AS reseller_name,
       territory AS country
FROM r WHERE rn = 1
