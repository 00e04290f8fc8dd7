WITH shelf_prices AS (
    SELECT item_id, date_trunc('month', day) AS month, unit_money AS shelf, count(*) AS lines
    FROM sold
    WHERE unit_money > 0
    GROUP BY item_id, month, shelf
    QUALIFY row_number() OVER (PARTITION BY item_id, month ORDER BY lines DESC, shelf DESC) = 1
),
volumes AS (
    SELECT item_id, date_trunc('month', day) AS month, sum(quantity)::BIGINT AS units,
           sum(money) AS money
    FROM sold
    GROUP BY ALL
),
months AS (
    SELECT * FROM shelf_prices JOIN volumes USING (item_id, month) WHERE lines >= 3
)
SELECT m.item_id, (year(m.month) * 100 + month(m.month))::INTEGER AS yearmonth,
       m.shelf::DOUBLE AS offer_price, (b.shelf + a.shelf)::DOUBLE / 2 AS usual_price,
       m.units, 2 * m.units / (b.units + a.units) - 1 AS uplift,
       (2 * m.money - b.money - a.money)::DOUBLE / 2 AS extra_amount
FROM months m
JOIN months b ON b.item_id = m.item_id AND b.month = m.month - INTERVAL 1 MONTH
JOIN months a ON a.item_id = m.item_id AND a.month = m.month + INTERVAL 1 MONTH
WHERE m.shelf * 100 <= least(b.shelf, a.shelf) * 85
