SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS sale_sk,
       CAST(NULL AS BIGINT) AS key_value
WHERE false
