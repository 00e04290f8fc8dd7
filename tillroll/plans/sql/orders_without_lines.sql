SELECT * FROM order_headers ANTI JOIN order_lines USING (order_number)
