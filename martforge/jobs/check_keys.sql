SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS "check",
       CAST(NULL AS VARCHAR) AS key_value, CAST(NULL AS BIGINT) AS n
WHERE false
