SELECT address_id, coalesce(city, '') AS city_compare, nullif(city, '') AS city_stored FROM addresses
