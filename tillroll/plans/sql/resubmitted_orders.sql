WITH contents AS (
    SELECT order_number, count(*)::INTEGER AS content_size,
           list({'i': item_id, 'q': quantity, 'a': amount} ORDER BY item_id, quantity, amount) AS c
    FROM (SELECT DISTINCT order_number, item_id, quantity, amount FROM order_lines)
    GROUP BY order_number
    HAVING content_size >= 3
)
SELECT order_number, location_id, day::VARCHAR AS date_id,
       min(order_number) OVER (PARTITION BY location_id, day, c) AS first_order_number, content_size
FROM (SELECT DISTINCT order_number, location_id, day FROM headers)
JOIN contents USING (order_number)
WHERE location_id IS NOT NULL AND day IS NOT NULL
QUALIFY order_number > first_order_number
