SELECT h.order_number, h.location_id, c.* EXCLUDE (day) REPLACE (c.day::VARCHAR AS date_id)
FROM headers h
JOIN calendar c ON c.day = h.day
