WITH medians AS (
    SELECT item_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM order_lines
    WHERE price > 0 AND isfinite(price)
    GROUP BY item_id
    HAVING count(*) >= 10
)
SELECT l.*, median_price
FROM order_lines l JOIN medians USING (item_id)
WHERE price > 4 * median_price OR price < median_price / 4 OR NOT isfinite(price)
