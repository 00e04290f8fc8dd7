SELECT the_year, location_id, count(*) AS lines, count(DISTINCT order_number) AS orders,
       sum(quantity)::BIGINT AS units, sum(money)::DOUBLE AS amount
FROM corrected_sales
GROUP BY the_year, location_id
