SELECT (row_number() OVER (ORDER BY sum(money) DESC, order_number))::INTEGER AS place,
       order_number, sum(money)::DOUBLE AS amount
FROM sales
GROUP BY order_number
QUALIFY place <= 10
