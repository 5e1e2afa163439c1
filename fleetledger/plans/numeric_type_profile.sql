-- Narrowest integer type holding every value of each integer column.
WITH stats AS ({stats})
SELECT table_name, column_name,
       CASE WHEN lo IS NULL THEN 'tinyint'
            WHEN lo >= -128 AND hi <= 127 THEN 'tinyint'
            WHEN lo >= -32768 AND hi <= 32767 THEN 'smallint'
            WHEN lo >= -2147483648 AND hi <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrowest
FROM stats
