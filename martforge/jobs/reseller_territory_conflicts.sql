-- with: extract_resellers, upsert_dim_reseller
SELECT r.store_id, count(DISTINCT r.territory) + max(CASE WHEN r.territory IS NULL THEN 1 ELSE 0 END) AS territories,
       any_value(d.country) AS kept_territory
FROM extract_resellers r LEFT JOIN upsert_dim_reseller d ON d.reseller_pk = r.store_id
WHERE r.store_id IS NOT NULL
GROUP BY r.store_id
HAVING count(DISTINCT r.territory) + max(CASE WHEN r.territory IS NULL THEN 1 ELSE 0 END) > 1
