SELECT *
FROM order_headers
WHERE order_number IN (SELECT order_number FROM order_lines WHERE item_id = 'SK100000007')
