-- The narrowest type that holds a column exactly, with the table's rows and the column's NULLs.
SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS stored_type,
       CASE WHEN count("{column}") = 0 THEN 'tinyint'
            WHEN NOT bool_and({whole}) THEN CASE WHEN bool_and({exact}) THEN 'float' ELSE 'double' END
            WHEN min("{column}") >= -128 AND max("{column}") <= 127 THEN 'tinyint'
            WHEN min("{column}") >= -32768 AND max("{column}") <= 32767 THEN 'smallint'
            WHEN min("{column}") >= -2147483648 AND max("{column}") <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type,
       count(*) AS rows, count(*) - count("{column}") AS nulls
FROM {table}
