SELECT order_number,
       lag(row_num, 1, 0) OVER (PARTITION BY order_number ORDER BY row_num) + 1 AS first_missing,
       row_num - 1 AS last_missing
FROM (SELECT DISTINCT order_number, row_num FROM order_lines)
WHERE order_number IS NOT NULL AND row_num > 0
QUALIFY first_missing <= last_missing
