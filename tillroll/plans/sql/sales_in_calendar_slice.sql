SELECT order_number, row_num, item_id, quantity, price, amount, location_id, date_id
FROM sales
WHERE the_year = 2023 AND the_quarter = 2 AND half_month = 1
