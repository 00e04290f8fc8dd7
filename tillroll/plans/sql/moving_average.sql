SELECT date_id, sum(money)::DOUBLE AS amount,
       (avg(sum(money)) OVER (ORDER BY date_id ROWS 6 PRECEDING))::DOUBLE AS amount_ma
FROM sales
GROUP BY date_id
