SELECT order_number, row_num, item_id, quantity, price, amount, location_id, date_id
FROM sales
WHERE location_id IN ('LC00001', 'LC00003', 'LC00102')
