WITH daily AS (
    SELECT item_id, date_id, price
    FROM sold
    WHERE price > 0 AND isfinite(price)
    GROUP BY item_id, date_id, price
    QUALIFY row_number() OVER (PARTITION BY item_id, date_id ORDER BY count(*) DESC, price) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY date_id)
            - row_number() OVER (PARTITION BY item_id, price ORDER BY date_id) AS run
    FROM daily
)
SELECT item_id, min(date_id) AS first_date, max(date_id) AS last_date, price,
       count(*)::INTEGER AS sale_days
FROM runs
GROUP BY item_id, price, run
