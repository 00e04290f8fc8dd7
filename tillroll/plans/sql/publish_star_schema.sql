WITH items AS (
    SELECT item_id, row_number() OVER (ORDER BY min(day), item_id) AS key
    FROM sales WHERE item_id IS NOT NULL GROUP BY item_id
),
locations AS (
    SELECT location_id, row_number() OVER (ORDER BY min(day), location_id) AS key
    FROM sales WHERE location_id IS NOT NULL GROUP BY location_id
)
SELECT order_number, row_num, strftime(day, '%Y%m%d')::INTEGER AS date_key,
       coalesce(locations.key, 0) AS location_key, coalesce(items.key, 0) AS item_key,
       quantity, price, amount, location_id, item_id
FROM sales LEFT JOIN items USING (item_id) LEFT JOIN locations USING (location_id)
