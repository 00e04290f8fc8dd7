SELECT order_number, row_num, count(*) AS n
FROM order_lines
WHERE order_number IS NOT NULL
GROUP BY ALL
HAVING n > 1
