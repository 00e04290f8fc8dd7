SELECT * FROM order_lines ANTI JOIN order_headers USING (order_number)
