SELECT r.order_number, r.row_num, r.item_id, r.location_id, r.quantity, r.date_id,
       s.order_number AS sale_order_number, s.row_num AS sale_row_num,
       (r.day - s.day)::INTEGER AS days_since_sale
FROM (SELECT *, row_number() OVER () AS return_no FROM sales WHERE quantity < 0) r
LEFT JOIN sold s
  ON s.item_id = r.item_id AND s.location_id = r.location_id
 AND s.day BETWEEN r.day - 90 AND r.day - 1
QUALIFY row_number() OVER (
    PARTITION BY return_no ORDER BY s.day DESC, s.order_number DESC, s.row_num DESC
) = 1
