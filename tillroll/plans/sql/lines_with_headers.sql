SELECT l.*, h.location_id, h.date_id
FROM order_lines l
JOIN order_headers h ON h.order_number = l.order_number
