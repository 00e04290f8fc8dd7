SELECT *
FROM (SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM line_batches)
QUALIFY order_number IS NULL
     OR rank() OVER (PARTITION BY order_number, row_num ORDER BY batch_no DESC NULLS LAST) = 1
