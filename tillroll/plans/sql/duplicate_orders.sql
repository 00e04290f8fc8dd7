SELECT order_number, count(*) AS n
FROM order_headers
WHERE order_number IS NOT NULL
GROUP BY ALL
HAVING n > 1
