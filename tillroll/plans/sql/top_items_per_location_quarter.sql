SELECT location_id, the_year, the_quarter, (row_number() OVER w)::INTEGER AS place, item_id,
       sum(quantity)::BIGINT AS units, sum(money)::DOUBLE AS amount
FROM sales
WHERE location_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY location_id, the_year, the_quarter, item_id
WINDOW w AS (PARTITION BY location_id, the_year, the_quarter ORDER BY sum(money) DESC, item_id)
QUALIFY place <= 5
