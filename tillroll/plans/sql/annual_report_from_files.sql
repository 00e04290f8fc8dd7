WITH joined AS (
    SELECT the_year, order_number, item_id, quantity, amount::VARCHAR::DECIMAL(24, 2) AS money
    FROM (SELECT DISTINCT * FROM delivered_lines)
    JOIN (SELECT DISTINCT * FROM delivered_headers) USING (order_number)
    JOIN (SELECT DISTINCT * FROM delivered_calendar) USING (date_id)
),
years AS (
    SELECT the_year, count(DISTINCT order_number) AS orders, sum(quantity)::BIGINT AS units,
           sum(money)::DOUBLE AS amount
    FROM joined GROUP BY the_year
),
best_orders AS (
    SELECT the_year, order_number AS top_order, sum(money)::DOUBLE AS top_order_amount
    FROM joined GROUP BY the_year, order_number
    QUALIFY row_number() OVER (PARTITION BY the_year ORDER BY sum(money) DESC, order_number) = 1
),
best_items AS (
    SELECT the_year, item_id AS top_item, sum(money)::DOUBLE AS top_item_amount
    FROM joined WHERE item_id IS NOT NULL GROUP BY the_year, item_id
    QUALIFY row_number() OVER (PARTITION BY the_year ORDER BY sum(money) DESC, item_id) = 1
)
SELECT * FROM years JOIN best_orders USING (the_year) LEFT JOIN best_items USING (the_year)
