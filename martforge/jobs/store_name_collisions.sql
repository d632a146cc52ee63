SELECT name, count(DISTINCT business_entity_id) AS stores, min(business_entity_id) AS min_id, max(business_entity_id) AS max_id
FROM stores WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT business_entity_id) > 1
