SELECT the_year, count(DISTINCT order_number) AS orders, sum(quantity)::BIGINT AS units,
       sum(money)::DOUBLE AS amount
FROM sales
GROUP BY the_year
